-- Per named assignee: the issue summary against the team mean of the rounded mean
-- resolution days, with exact comparisons, labels, and the resolution-rate ranking.
with i as (
    select assignee, priority, created, resolved is not null as is_resolved,
        date_diff('day', cast(timezone('UTC', created) as date),
                  cast(timezone('UTC', coalesce(resolved, timestamptz '2024-02-01 00:00:00+00')) as date)) as days,
        sign(coalesce(time_spent, 0)) * ((abs(cast(coalesce(time_spent, 0) as hugeint)) * 200 + 3600) // 7200) as spent_cents,
        sign(coalesce(original_estimate, 0)) * ((abs(cast(coalesce(original_estimate, 0) as hugeint)) * 200 + 3600) // 7200) as estimate_cents
    from issues where coalesce(_loader_deleted, false) = false and assignee is not null
), g as (
    select assignee,
        count(*) as total_issues,
        count(*) filter (where is_resolved) as resolved_issues,
        count(*) filter (where not is_resolved) as open_issues,
        count(*) filter (where priority = 1) as highest_priority_count,
        count(*) filter (where priority = 2) as high_priority_count,
        count(*) filter (where priority = 3) as medium_priority_count,
        count(*) filter (where priority in (4, 5)) as low_priority_count,
        sum(days) filter (where is_resolved) as days_sum,
        median(days) filter (where is_resolved) as days_median,
        max(days) filter (where is_resolved) as days_max,
        sum(spent_cents) as spent_cents,
        sum(estimate_cents) as estimate_cents,
        min(created) as first_issue_created_at,
        max(created) as last_issue_created_at
    from i group by assignee
), s as (
    select *,
        case when resolved_issues > 0 then sign(days_sum) * ((abs(cast(days_sum as hugeint)) * 20 + resolved_issues) // (2 * resolved_issues)) end as avg_tenths
    from g
), t as (
    select *,
        sum(avg_tenths) over () as team_tenths,
        count(avg_tenths) over () as team_n
    from s
), d as (
    select *, avg_tenths * team_n - team_tenths as diff_num, 10 * team_n as diff_den from t
)
select assignee, total_issues, open_issues, resolved_issues,
    cast(round(cast(cast(cast(resolved_issues as double) / cast(total_issues as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as resolution_rate_pct,
    highest_priority_count, high_priority_count, medium_priority_count, low_priority_count,
    cast(round(cast(cast(cast(highest_priority_count + high_priority_count as double) / cast(total_issues as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as high_priority_pct,
    avg_tenths / 10.0 as avg_days_to_resolve,
    cast(days_median as double) as median_days_to_resolve,
    cast(days_max as integer) as max_days_to_resolve,
    case when team_n > 0 then cast(team_tenths as double) / cast(diff_den as double) end as team_avg_days_to_resolve,
    case when diff_den > 0 then sign(diff_num) * ((abs(diff_num) * 20 + diff_den) // (2 * diff_den)) / 10.0 end as days_vs_team_avg,
    case when diff_num < 0 then 'Faster than average' when diff_num > 0 then 'Slower than average' else 'On par' end as speed_vs_team,
    sign(spent_cents) * ((abs(spent_cents) * 20 + 100) // 200) / 10.0 as total_time_spent_hours,
    sign(estimate_cents) * ((abs(estimate_cents) * 20 + 100 * total_issues) // (200 * total_issues)) / 10.0 as avg_original_estimate_hours,
    first_issue_created_at, last_issue_created_at,
    case when cast(round(cast(cast(cast(resolved_issues as double) / cast(total_issues as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) >= 80
              and diff_num <= 0 then 'High Performer'
         when cast(round(cast(cast(cast(resolved_issues as double) / cast(total_issues as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) >= 60 then 'On Track'
         else 'Needs Attention' end as performance_tier
from d
order by resolution_rate_pct desc, assignee
