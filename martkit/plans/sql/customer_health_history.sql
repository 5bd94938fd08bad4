-- Health score and tier of every current account at the end of each month of 2023 and of
-- January 2024, from the feedback and sessions known by then.
with ranked as (
    select *, row_number() over (
        partition by id
        order by _loader_synced desc, last_modified_date desc, name desc nulls last, type desc nulls last,
                 owner_id desc nulls last, parent_id desc nulls last, industry desc nulls last,
                 annual_revenue desc nulls last, number_of_employees desc nulls last, billing_city desc nulls last,
                 billing_state desc nulls last, billing_country desc nulls last, billing_postal_code desc nulls last,
                 phone desc nulls last, website desc nulls last, account_source desc nulls last, rating desc nulls last,
                 sla_c desc nulls last, customer_priority_c desc nulls last, active_c desc nulls last,
                 created_date desc nulls last, last_activity_date desc nulls last, last_viewed_date desc nulls last,
                 is_deleted desc nulls last, _loader_deleted desc nulls last) as rn
    from accounts
), months as (
    select cast(unnest(generate_series(timestamp '2023-01-01', timestamp '2024-01-01', interval 1 month)) as timestamp) as m
), grid as (
    select id, m, m + interval 1 month as until
    from ranked, months
    where rn = 1 and coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
        and (created_date is null or m >= date_trunc('month', timezone('UTC', created_date)))
), f as (
    select g.id, g.m, count(*) as feedback, sum(rating) as stars, count(rating) as rated,
        count(*) filter (where rating >= 4) as positive
    from grid g join feedback x on x.customer_id = g.id and x.feedback_date < cast(g.until as date)
    where coalesce(x._loader_deleted, false) = false
    group by g.id, g.m
), s as (
    select g.id, g.m, count(*) as sessions
    from grid g join sessions x on x.user_id = g.id and timezone('UTC', x._loader_synced) < g.until
    where coalesce(x._loader_deleted, false) = false
    group by g.id, g.m
), figures as (
    select g.id, g.m, coalesce(sessions, 0) as sessions,
        coalesce(case when rated > 0 then sign(stars) * ((abs(cast(stars as hugeint)) * 200 + rated) // (2 * rated)) / 100.0 end, 0) as avg_rating,
        coalesce(round(cast(cast(cast(positive as double) / cast(feedback as double) * 100.0 as varchar) as decimal(38,18)), 1), 0) as positive_pct
    from grid g
    left join f on f.id = g.id and f.m = g.m
    left join s on s.id = g.id and s.m = g.m
), scored as (
    select id, m, cast(round(least(cast(avg_rating as decimal(12,2)) * 10, 50) + least(cast(positive_pct as decimal(12,1)) * 0.3, 30)
        + least(cast(sessions as decimal(20,0)) * 2, 20), 1) as double) as score
    from figures
), tiers as (
    select *, case when score >= 75 then 'Healthy' when score >= 50 then 'At Risk' else 'Critical' end as tier from scored
)
select id as account_id, strftime(m, '%Y-%m') as month, score as customer_health_score, tier as health_tier,
    lag(tier) over (partition by id order by m) as previous_tier
from tiers
