-- Latest upload of each (file, line): greatest modification time, then sync time (then the
-- other columns, greatest first), staged like the financial lines.
with ranked as (
    select *, row_number() over (
        partition by _file, _line
        order by try_cast(_modified as timestamptz) desc nulls last, _loader_synced desc nulls last,
                 _modified desc nulls last, id desc nulls last, report_date desc nulls last,
                 revenue desc nulls last, expenses desc nulls last, _loader_deleted desc nulls last) as rn
    from financial_lines
), live as (
    select *,
        case when regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             then cast(try_strptime(report_date, '%Y-%m-%d') as date) end as parsed_date,
        cast(coalesce(expenses, 0) as decimal(18,2)) as expenses_filled
    from ranked
    where rn = 1 and coalesce(_loader_deleted, false) = false and revenue is not null
), cents as (
    select *, cast((revenue - expenses_filled) * 100 as hugeint) as profit_cents,
        cast(revenue * 100 as hugeint) as revenue_cents
    from live
)
select _file || '::' || cast(_line as varchar) as report_line_id, _file as source_file,
    parsed_date as report_date, strftime(parsed_date, '%Y-%m') as fiscal_month, revenue,
    expenses_filled as expenses, cast(revenue - expenses_filled as decimal(19,2)) as profit,
    case when revenue_cents <> 0 then sign(profit_cents) * sign(revenue_cents)
        * ((abs(profit_cents) * 100 * 200 + abs(revenue_cents)) // (2 * abs(revenue_cents))) / 100.0 end as profit_margin_pct,
    revenue - expenses_filled > 0 as is_profitable, _loader_synced as synced_at
from cents
