-- Staged tickets: live rows with priority label, calendar days to resolution (or to the
-- clock 2024-02-01 while open) and hours rounded half away from zero to 2 decimals.
select
    id as issue_id, key as issue_key, parent_id as parent_issue_id, project as project_id,
    issue_type as issue_type_id, status as status_id, status_category as status_category_id,
    priority as priority_id,
    case priority when 1 then 'Highest' when 2 then 'High' when 3 then 'Medium'
                  when 4 then 'Low' when 5 then 'Lowest' else 'Unknown' end as priority_label,
    assignee, reporter, creator, summary, description, environment,
    created as created_at, updated as updated_at, resolved as resolved_at, due_date,
    status_category_changed as status_category_changed_at,
    resolved is not null as is_resolved,
    cast(date_diff('day', cast(timezone('UTC', created) as date),
                   cast(timezone('UTC', coalesce(resolved, timestamptz '2024-02-01 00:00:00+00')) as date)) as integer) as days_to_resolve,
    cast(cast(sign(coalesce(time_spent, 0)) * ((abs(cast(coalesce(time_spent, 0) as hugeint)) * 200 + 3600) // 7200) as decimal(20,0)) * 0.01 as decimal(20,2)) as time_spent_hours,
    cast(cast(sign(coalesce(original_estimate, 0)) * ((abs(cast(coalesce(original_estimate, 0) as hugeint)) * 200 + 3600) // 7200) as decimal(20,0)) * 0.01 as decimal(20,2)) as original_estimate_hours,
    cast(cast(sign(coalesce(remaining_estimate, 0)) * ((abs(cast(coalesce(remaining_estimate, 0) as hugeint)) * 200 + 3600) // 7200) as decimal(20,0)) * 0.01 as decimal(20,2)) as remaining_estimate_hours,
    _loader_synced as synced_at
from issues
where coalesce(_loader_deleted, false) = false
