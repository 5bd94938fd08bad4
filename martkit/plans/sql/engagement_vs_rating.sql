-- Accounts, accounts with feedback, exact mean rating and health per band of live sessions.
with a as (
    select id as account_id from accounts
    where coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
), fg as (
    select customer_id, count(*) as total, sum(rating) as s, count(rating) as c,
        count(*) filter (where rating >= 4) as pos
    from feedback where coalesce(_loader_deleted, false) = false group by customer_id
), f as (
    select customer_id, total,
        case when c > 0 then sign(s) * ((abs(cast(s as hugeint)) * 200 + c) // (2 * c)) end as rating_h,
        cast(round(cast(cast(cast(pos as double) / cast(total as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as pct
    from fg
), ss as (
    select user_id, count(*) as n from sessions where coalesce(_loader_deleted, false) = false group by user_id
), j as (
    select coalesce(ss.n, 0) as n, coalesce(f.total, 0) as total, f.rating_h,
        round(least(cast(coalesce(f.rating_h, 0) as decimal(20,0)) * 0.1, 50)
              + least(cast(coalesce(f.pct, 0) as decimal(12,1)) * 0.3, 30)
              + least(cast(coalesce(ss.n, 0) as decimal(20,0)) * 2, 20), 1) as score
    from a left join f on a.account_id = f.customer_id left join ss on a.account_id = ss.user_id
), t as (
    select *, cast(score * 10 as hugeint) as tenths,
        case when n = 0 then '0' when n = 1 then '1' when n <= 4 then '2-4' when n <= 9 then '5-9' else '10+' end as session_band
    from j
)
select session_band, count(*) as accounts, count(*) filter (where total > 0) as accounts_with_feedback,
    case when count(rating_h) > 0 then sign(sum(rating_h)) * ((abs(sum(rating_h)) * 2 + count(rating_h)) // (2 * count(rating_h))) / 100.0 end as avg_rating,
    sign(sum(tenths)) * ((abs(sum(tenths)) * 2 + count(*)) // (2 * count(*))) / 10.0 as avg_health_score
from t group by session_band
