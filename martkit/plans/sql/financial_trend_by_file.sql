-- Per book file and date: totals, previous date of the same file (NULL date last), growth
-- rounded exactly, and the file's running revenue.
with s as (
    select _file as source_file,
        case when regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             then cast(try_strptime(report_date, '%Y-%m-%d') as date) end as report_date,
        revenue, cast(revenue - coalesce(expenses, 0) as decimal(19,2)) as profit
    from financial_lines where coalesce(_loader_deleted, false) = false and revenue is not null
), p as (
    select source_file, report_date, cast(sum(revenue) as decimal(28,2)) as revenue,
        cast(sum(profit) as decimal(29,2)) as profit
    from s group by all
), w as (
    select *, lag(revenue) over (partition by source_file order by report_date asc nulls last) as prev_revenue,
        sum(revenue) over (partition by source_file order by report_date asc nulls last
                           rows between unbounded preceding and current row) as cum
    from p
), c as (
    select *, cast((revenue - prev_revenue) * 100 as hugeint) as d, cast(prev_revenue * 100 as hugeint) as b from w
)
select source_file, report_date, revenue, profit, prev_revenue,
    case when b <> 0 then sign(d) * sign(b) * ((abs(d) * 100 * 200 + abs(b)) // (2 * abs(b))) / 100.0 end as revenue_growth_pct,
    cast(cum as decimal(38,2)) as cumulative_revenue
from c
