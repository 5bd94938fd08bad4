-- Financial totals per report date and file, ordered by date (NULL last) then file (NULL
-- last): previous row, delta, growth (exact, 2 decimals) and running totals over dates.
with s as (
    select _file as source_file,
        case when regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             then cast(try_strptime(report_date, '%Y-%m-%d') as date) end as report_date,
        revenue,
        cast(coalesce(expenses, 0) as decimal(18,2)) as expenses,
        cast(revenue - coalesce(expenses, 0) as decimal(19,2)) as profit
    from financial_lines
    where coalesce(_loader_deleted, false) = false and revenue is not null
), p as (
    select report_date, strftime(report_date, '%Y-%m') as fiscal_month, source_file,
        cast(sum(revenue) as decimal(28,2)) as total_revenue,
        cast(sum(expenses) as decimal(28,2)) as total_expenses,
        cast(sum(profit) as decimal(29,2)) as total_profit,
        cast(sum(profit) * 100 as hugeint) as profit_cents,
        cast(sum(revenue) * 100 as hugeint) as revenue_cents,
        count(*) as line_count,
        bool_or(profit > 0) as any_profitable_lines
    from s group by report_date, source_file
), w as (
    select *,
        lag(total_revenue) over (order by report_date asc nulls last, source_file asc nulls last) as prev_period_revenue,
        lag(total_profit) over (order by report_date asc nulls last, source_file asc nulls last) as prev_period_profit,
        sum(total_revenue) over (order by report_date asc nulls last range between unbounded preceding and current row) as cumulative_revenue,
        sum(total_profit) over (order by report_date asc nulls last range between unbounded preceding and current row) as cumulative_profit
    from p
), c as (
    select *,
        cast((total_revenue - prev_period_revenue) * 100 as hugeint) as delta_cents,
        cast(prev_period_revenue * 100 as hugeint) as prev_cents
    from w
)
select report_date, fiscal_month, source_file, total_revenue, total_expenses, total_profit,
    case when revenue_cents <> 0 then sign(profit_cents) * sign(revenue_cents)
        * ((abs(profit_cents) * 100 * 200 + abs(revenue_cents)) // (2 * abs(revenue_cents))) / 100.0 end as profit_margin_pct,
    line_count, any_profitable_lines, prev_period_revenue, prev_period_profit,
    cast(total_revenue - prev_period_revenue as decimal(29,2)) as revenue_delta,
    case when prev_cents <> 0 then sign(delta_cents) * sign(prev_cents)
        * ((abs(delta_cents) * 100 * 200 + abs(prev_cents)) // (2 * abs(prev_cents))) / 100.0 end as revenue_growth_pct,
    cast(total_profit - prev_period_profit as decimal(30,2)) as profit_delta,
    cast(cumulative_revenue as decimal(38,2)) as cumulative_revenue,
    cast(cumulative_profit as decimal(38,2)) as cumulative_profit
from c
order by report_date asc nulls last, source_file asc nulls last
