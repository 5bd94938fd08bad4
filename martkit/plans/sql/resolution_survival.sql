-- Kaplan-Meier estimate per priority: at each age, the share of the tickets at risk that was
-- not resolved, multiplied over all ages up to it.
with ranked as (
    select *, row_number() over (partition by id order by _loader_synced desc, updated desc,
        priority desc nulls last, created desc nulls last, resolved desc nulls last) as rn
    from issues
), tickets as (
    select case priority when 1 then 'Highest' when 2 then 'High' when 3 then 'Medium'
                         when 4 then 'Low' when 5 then 'Lowest' else 'Unknown' end as priority_label,
        greatest(date_diff('day', cast(timezone('UTC', created) as date),
            cast(timezone('UTC', coalesce(resolved, timestamptz '2024-02-01 00:00:00+00')) as date)), 0) as days,
        resolved is not null as is_resolved
    from ranked where rn = 1 and coalesce(_loader_deleted, false) = false
), ages as (
    select priority_label, days, count(*) as tickets, count(*) filter (where is_resolved) as resolved
    from tickets group by all
), risk as (
    select *, sum(tickets) over (partition by priority_label order by days desc) as at_risk from ages
)
select a.priority_label, cast(a.days as integer) as days, cast(a.at_risk as bigint) as at_risk, a.resolved,
    list_reduce(list(1 - b.resolved / cast(b.at_risk as double) order by b.days), lambda x, y: x * y) as share_open
from risk a join risk b on b.priority_label = a.priority_label and b.days <= a.days and b.resolved > 0
where a.resolved > 0
group by all
