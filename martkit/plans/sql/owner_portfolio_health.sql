-- Per account owner: accounts per health tier, exact mean health score, total revenue.
with a as (
    select id as account_id, owner_id, annual_revenue from accounts
    where coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
), fg as (
    select customer_id, count(*) as total, sum(rating) as s, count(rating) as c,
        count(*) filter (where rating >= 4) as pos
    from feedback where coalesce(_loader_deleted, false) = false group by customer_id
), f as (
    select customer_id,
        case when c > 0 then sign(s) * ((abs(cast(s as hugeint)) * 200 + c) // (2 * c)) / 100.0 end as avg_rating,
        cast(round(cast(cast(cast(pos as double) / cast(total as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as pct
    from fg
), ss as (
    select user_id, count(*) as n from sessions where coalesce(_loader_deleted, false) = false group by user_id
), j as (
    select a.owner_id, a.annual_revenue,
        round(least(cast(coalesce(f.avg_rating, 0) as decimal(12,2)) * 10, 50)
              + least(cast(coalesce(f.pct, 0) as decimal(12,1)) * 0.3, 30)
              + least(cast(coalesce(ss.n, 0) as decimal(20,0)) * 2, 20), 1) as score
    from a left join f on a.account_id = f.customer_id left join ss on a.account_id = ss.user_id
), t as (
    select *, case when score >= 75 then 'Healthy' when score >= 50 then 'At Risk' else 'Critical' end as tier,
        cast(score * 10 as hugeint) as tenths
    from j
)
select owner_id, count(*) as accounts,
    count(*) filter (where tier = 'Healthy') as healthy,
    count(*) filter (where tier = 'At Risk') as at_risk,
    count(*) filter (where tier = 'Critical') as critical,
    sign(sum(tenths)) * ((abs(sum(tenths)) * 2 + count(*)) // (2 * count(*))) / 10.0 as avg_health_score,
    cast(sum(annual_revenue) as decimal(38,2)) as total_annual_revenue
from t group by owner_id
