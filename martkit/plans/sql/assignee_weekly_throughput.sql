-- Issues resolved per assignee and Monday-start week, every week of the assignee's range,
-- with the exact mean over the week and up to three weeks before it.
with ranked as (
    select *, row_number() over (
        partition by id
        order by _loader_synced desc, updated desc, key desc nulls last, parent_id desc nulls last,
                 project desc nulls last, issue_type desc nulls last, status desc nulls last,
                 status_category desc nulls last, priority desc nulls last, assignee desc nulls last,
                 reporter desc nulls last, creator desc nulls last, summary desc nulls last,
                 description desc nulls last, environment desc nulls last, created desc nulls last,
                 resolved desc nulls last, due_date desc nulls last, status_category_changed desc nulls last,
                 time_spent desc nulls last, original_estimate desc nulls last, remaining_estimate desc nulls last,
                 _loader_deleted desc nulls last) as rn
    from issues
), cur as (
    select * from ranked where rn = 1 and coalesce(_loader_deleted, false) = false
), c as (
    select assignee, cast(date_trunc('week', timezone('UTC', resolved)) as date) as week_start, count(*) as resolved
    from cur where resolved is not null group by all
), spans as (
    select assignee, min(week_start) as w0, max(week_start) as w1 from c group by assignee
), weeks as (
    select assignee, cast(unnest(generate_series(w0, w1, interval 7 day)) as date) as week_start from spans
), filled as (
    select w.assignee, w.week_start, coalesce(c.resolved, 0) as resolved
    from weeks w left join c on w.assignee is not distinct from c.assignee and w.week_start = c.week_start
), mv as (
    select *, sum(resolved) over win as s, count(*) over win as n from filled
    window win as (partition by assignee order by week_start rows between 3 preceding and current row)
)
select assignee, week_start, cast(resolved as bigint) as resolved,
    ((s * 200 + n) // (2 * n)) / 100.0 as moving_avg_4w
from mv
