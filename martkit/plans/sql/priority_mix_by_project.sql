-- Live issues per project and priority label, with the label's share of the project.
with i as (
    select project as project_id,
        case priority when 1 then 'Highest' when 2 then 'High' when 3 then 'Medium'
                      when 4 then 'Low' when 5 then 'Lowest' else 'Unknown' end as priority_label,
        resolved is not null as is_resolved
    from issues where coalesce(_loader_deleted, false) = false
), g as (
    select project_id, priority_label, count(*) as issues, count(*) filter (where not is_resolved) as open_issues
    from i group by all
)
select project_id, priority_label, issues, open_issues,
    cast(round(cast(cast(cast(issues as double) / cast(sum(issues) over (partition by project_id) as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as share_pct
from g
