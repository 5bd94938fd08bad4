-- Monthly finance (from the per-date-and-file overview) beside monthly feedback sentiment,
-- full outer join on calendar month, with the four-way signal label.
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
    select strftime(report_date, '%Y-%m') as fiscal_month,
        sum(revenue) as total_revenue, sum(expenses) as total_expenses, sum(profit) as total_profit,
        cast(sum(profit) * 100 as hugeint) as profit_cents,
        cast(sum(revenue) * 100 as hugeint) as revenue_cents
    from s group by report_date, source_file
), pm as (
    select *, case when revenue_cents <> 0 then sign(profit_cents) * sign(revenue_cents)
        * ((abs(profit_cents) * 100 * 200 + abs(revenue_cents)) // (2 * abs(revenue_cents))) end as margin_hundredths
    from p
), fin as (
    select fiscal_month,
        cast(sum(total_revenue) as decimal(38,2)) as monthly_revenue,
        cast(sum(total_expenses) as decimal(38,2)) as monthly_expenses,
        cast(sum(total_profit) as decimal(38,2)) as monthly_profit,
        cast(cast(sum(margin_hundredths) as decimal(38,0)) * 0.01 as double) / cast(count(margin_hundredths) as double) as avg_profit_margin_pct
    from pm where fiscal_month is not null group by fiscal_month
), fb as (
    select strftime(feedback_date, '%Y-%m') as fiscal_month,
        count(*) as monthly_feedback_count, sum(rating) as rating_sum, count(rating) as rated,
        count(*) filter (where rating >= 4) as monthly_positive_count,
        count(*) filter (where rating <= 2) as monthly_negative_count
    from feedback
    where coalesce(_loader_deleted, false) = false and feedback_date is not null
    group by 1
), fbr as (
    select *,
        case when rated > 0 then sign(rating_sum) * ((abs(cast(rating_sum as hugeint)) * 200 + rated) // (2 * rated)) / 100.0 end as monthly_avg_rating,
        cast(round(cast(cast(cast(monthly_positive_count as double) / cast(monthly_feedback_count as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as monthly_positive_pct
    from fb
)
select coalesce(fin.fiscal_month, fbr.fiscal_month) as fiscal_month,
    monthly_revenue, monthly_expenses, monthly_profit, avg_profit_margin_pct,
    monthly_feedback_count, monthly_avg_rating, monthly_positive_count, monthly_negative_count,
    monthly_positive_pct,
    case when monthly_profit > 0 and monthly_avg_rating >= 4 then 'Growing & Loved'
         when monthly_profit > 0 and monthly_avg_rating < 3 then 'Growing but Struggling'
         when monthly_profit <= 0 and monthly_avg_rating >= 4 then 'Loved but Unprofitable'
         else 'Needs Focus' end as month_signal
from fin full outer join fbr on fin.fiscal_month = fbr.fiscal_month
order by 1
