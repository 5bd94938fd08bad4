-- Monthly cohorts of users by the month of their first live session row, and how many of
-- each cohort have a row in each later month.
with um as (
    select distinct user_id, strftime(timezone('UTC', _loader_synced), '%Y-%m') as month
    from sessions where coalesce(_loader_deleted, false) = false and user_id is not null
), first as (
    select user_id, min(month) as cohort_month from um group by user_id
), sizes as (
    select cohort_month, count(*) as cohort_size from first group by cohort_month
), act as (
    select f.cohort_month, um.month as activity_month, count(*) as active_users
    from um join first f using (user_id) group by all
)
select a.cohort_month, a.activity_month,
    cast(date_diff('month', cast(a.cohort_month || '-01' as date), cast(a.activity_month || '-01' as date)) as integer) as months_since,
    s.cohort_size, a.active_users,
    cast(round(cast(cast(cast(a.active_users as double) / cast(s.cohort_size as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as retention_pct
from act a join sizes s using (cohort_month)
