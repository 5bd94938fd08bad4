-- Pairs of current issues in one project with equal normalised summaries created at most
-- seven days apart.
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
), n as (
    select id, key, project, trim(regexp_replace(lower(summary), '\s+', ' ', 'g')) as s, epoch_us(created) as t from cur
)
select a.id as issue_id_a, b.id as issue_id_b, a.key as issue_key_a, b.key as issue_key_b,
    cast(floor(abs(a.t - b.t) / 3600000000.0) as bigint) as hours_apart
from n a join n b on a.project = b.project and a.s = b.s and a.id < b.id
    and abs(a.t - b.t) <= cast(7 as bigint) * 86400 * 1000000
