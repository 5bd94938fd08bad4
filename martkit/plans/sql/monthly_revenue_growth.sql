-- Revenue and profit per calendar month against the calendar month just before.
with s as (
    select case when regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                then cast(try_strptime(report_date, '%Y-%m-%d') as date) end as d,
        revenue, revenue - coalesce(expenses, 0) as profit
    from financial_lines where coalesce(_loader_deleted, false) = false and revenue is not null
), m as (
    select strftime(d, '%Y-%m') as fiscal_month, cast(sum(revenue) as decimal(38,2)) as revenue,
        cast(sum(profit) as decimal(38,2)) as profit
    from s where d is not null group by 1
), j as (
    select m.*, p.revenue as prev_month_revenue
    from m left join m p on p.fiscal_month = strftime(cast(m.fiscal_month || '-01' as date) - interval 1 month, '%Y-%m')
), c as (
    select *, cast((revenue - prev_month_revenue) * 100 as hugeint) as dd, cast(prev_month_revenue * 100 as hugeint) as b from j
)
select fiscal_month, revenue, profit, prev_month_revenue,
    case when b <> 0 then sign(dd) * sign(b) * ((abs(dd) * 100 * 200 + abs(b)) // (2 * abs(b))) / 100.0 end as revenue_growth_pct
from c order by fiscal_month
