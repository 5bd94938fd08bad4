-- One row per staged account row with its feedback and session summaries (exact id match),
-- zero-filled counts and a health score computed in decimals on the rounded summary values.
with a as (
    select id as account_id, name as account_name, type as account_type, industry, billing_country,
        billing_city, billing_state, annual_revenue, number_of_employees,
        cast(null as varchar) as customer_priority, cast(null as varchar) as sla_tier,
        cast(null as varchar) as crm_rating, account_source, false as is_active,
        cast(date_diff('day', cast(timezone('UTC', created_date) as date), date '2024-02-01') as integer) as account_age_days,
        created_date as account_created_at,
        timezone('UTC', cast(last_activity_date as timestamp)) as last_activity_date
    from accounts
    where coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
), f0 as (
    select customer_id, product_id, rating, feedback_date
    from feedback where coalesce(_loader_deleted, false) = false
), fg as (
    select customer_id, count(*) as total_feedback_count, sum(rating) as rating_sum, count(rating) as rated,
        count(*) filter (where rating >= 4) as positive_feedback_count,
        count(*) filter (where rating <= 2) as negative_feedback_count,
        min(feedback_date) as first_feedback_date, max(feedback_date) as last_feedback_date,
        count(distinct product_id) as distinct_products_rated
    from f0 group by customer_id
), f as (
    select *,
        case when rated > 0 then sign(rating_sum) * ((abs(cast(rating_sum as hugeint)) * 200 + rated) // (2 * rated)) / 100.0 end as avg_rating,
        cast(round(cast(cast(cast(positive_feedback_count as double) / cast(total_feedback_count as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as positive_feedback_pct,
        cast(round(cast(cast(cast(positive_feedback_count - negative_feedback_count as double) / cast(total_feedback_count as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as nps_proxy
    from fg
), s as (
    select user_id, count(*) as active_session_count
    from sessions where coalesce(_loader_deleted, false) = false group by user_id
), j as (
    select a.*,
        coalesce(f.total_feedback_count, 0) as total_feedback_count,
        f.avg_rating,
        coalesce(f.positive_feedback_count, 0) as positive_feedback_count,
        coalesce(f.negative_feedback_count, 0) as negative_feedback_count,
        coalesce(f.positive_feedback_pct, 0.0) as positive_feedback_pct,
        f.nps_proxy,
        coalesce(f.distinct_products_rated, 0) as distinct_products_rated,
        f.first_feedback_date, f.last_feedback_date,
        coalesce(s.active_session_count, 0) as active_session_count,
        coalesce(s.active_session_count, 0) > 1 as has_multiple_sessions,
        cast(round(
            least(cast(coalesce(f.avg_rating, 0) as decimal(12,2)) * 10, 50)
            + least(cast(coalesce(f.positive_feedback_pct, 0) as decimal(12,1)) * 0.3, 30)
            + least(cast(coalesce(s.active_session_count, 0) as decimal(20,0)) * 2, 20), 1) as double) as customer_health_score
    from a
    left join f on a.account_id = f.customer_id
    left join s on a.account_id = s.user_id
)
select account_id, account_name, account_type, industry, billing_country, billing_city,
    billing_state, annual_revenue, number_of_employees, customer_priority, sla_tier, crm_rating,
    account_source, is_active, account_age_days, account_created_at, last_activity_date,
    total_feedback_count, avg_rating, positive_feedback_count, negative_feedback_count,
    positive_feedback_pct, nps_proxy, distinct_products_rated, first_feedback_date,
    last_feedback_date, active_session_count, has_multiple_sessions, customer_health_score,
    case when customer_health_score >= 75 then 'Healthy' when customer_health_score >= 50 then 'At Risk'
         else 'Critical' end as health_tier
from j
