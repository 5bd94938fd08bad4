-- Latest synced version of each issue id (then latest update; remaining ties by the other
-- columns, greatest first), kept when that version is not soft-deleted, staged.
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
)
select id as issue_id, key as issue_key,
    case priority when 1 then 'Highest' when 2 then 'High' when 3 then 'Medium'
                  when 4 then 'Low' when 5 then 'Lowest' else 'Unknown' end as priority_label,
    assignee, created as created_at, resolved as resolved_at, resolved is not null as is_resolved,
    cast(date_diff('day', cast(timezone('UTC', created) as date),
                   cast(timezone('UTC', coalesce(resolved, timestamptz '2024-02-01 00:00:00+00')) as date)) as integer) as days_to_resolve,
    cast(cast(sign(coalesce(time_spent, 0)) * ((abs(cast(coalesce(time_spent, 0) as hugeint)) * 200 + 3600) // 7200) as decimal(20,0)) * 0.01 as decimal(20,2)) as time_spent_hours,
    _loader_synced as synced_at
from ranked
where rn = 1 and coalesce(_loader_deleted, false) = false
