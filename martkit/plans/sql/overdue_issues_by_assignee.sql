-- Per assignee, among current issues with a due date: resolved after the due date, open
-- and past due at 2024-02-01, and the on-time share.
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
)
select assignee, count(*) as with_due_date,
    count(*) filter (where resolved is not null and cast(timezone('UTC', resolved) as date) > due_date) as late_resolved,
    count(*) filter (where resolved is null and due_date < date '2024-02-01') as overdue_open,
    cast(round(cast(cast(cast(count(*)
        - count(*) filter (where resolved is not null and cast(timezone('UTC', resolved) as date) > due_date)
        - count(*) filter (where resolved is null and due_date < date '2024-02-01') as double)
        / cast(count(*) as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as on_time_pct
from cur where due_date is not null group by assignee
