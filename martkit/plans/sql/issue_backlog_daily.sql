-- Every UTC day from the first creation day to 2024-01-31: issues created, resolved, and
-- open at the end of the day (created by then, not resolved before the next midnight).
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
), d as (
    select cast(timezone('UTC', created) as date) as c, cast(timezone('UTC', resolved) as date) as r from cur
), cal as (
    select cast(unnest(generate_series((select min(c) from d), date '2024-01-31', interval 1 day)) as date) as day
)
select day,
    (select count(*) from d where c = day) as created,
    (select count(*) from d where r = day) as resolved,
    (select count(*) from d where c <= day and (r is null or r > day)) as open_at_end
from cal
