-- Per project: volume, resolution rate, exact mean days over resolved issues, against the
-- unrounded mean of the projects' rounded means.
with i as (
    select project as project_id, resolved is not null as is_resolved,
        date_diff('day', cast(timezone('UTC', created) as date),
                  cast(timezone('UTC', coalesce(resolved, timestamptz '2024-02-01 00:00:00+00')) as date)) as days
    from issues where coalesce(_loader_deleted, false) = false
), g as (
    select project_id, count(*) as total_issues, count(*) filter (where is_resolved) as resolved_issues,
        sum(days) filter (where is_resolved) as ds
    from i group by project_id
), s as (
    select *, case when resolved_issues > 0 then sign(ds) * ((abs(cast(ds as hugeint)) * 20 + resolved_issues) // (2 * resolved_issues)) end as tenths
    from g
), t as (
    select *, sum(tenths) over () as team_tenths, count(tenths) over () as team_n from s
)
select project_id, total_issues, resolved_issues,
    cast(round(cast(cast(cast(resolved_issues as double) / cast(total_issues as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as resolution_rate_pct,
    tenths / 10.0 as avg_days_to_resolve,
    case when team_n > 0 then cast(team_tenths as double) / cast(10 * team_n as double) end as project_mean,
    case when tenths * team_n - team_tenths < 0 then 'Faster than average'
         when tenths * team_n - team_tenths > 0 then 'Slower than average' else 'On par' end as speed_vs_projects
from t
