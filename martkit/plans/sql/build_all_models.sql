-- Row counts of the ten tables of a full build: five staged tables and five marts.
select 'stg_accounts' as table_name, count(*) as row_count from accounts where coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
union all select 'stg_feedback', count(*) from feedback where coalesce(_loader_deleted, false) = false
union all select 'stg_sessions', count(*) from sessions where coalesce(_loader_deleted, false) = false
union all select 'stg_issues', count(*) from issues where coalesce(_loader_deleted, false) = false
union all select 'stg_financials', count(*) from financial_lines where coalesce(_loader_deleted, false) = false and revenue is not null
union all select 'customer_360', count(*) from accounts where coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
union all select 'product_feedback', count(*) from (
    select product_id from feedback where coalesce(_loader_deleted, false) = false group by product_id)
union all select 'financial_overview', count(*) from (
    select distinct _file, case when regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                then cast(try_strptime(report_date, '%Y-%m-%d') as date) end
    from financial_lines where coalesce(_loader_deleted, false) = false and revenue is not null)
union all select 'revenue_vs_sentiment', count(*) from (
    select strftime(cast(try_strptime(report_date, '%Y-%m-%d') as date), '%Y-%m') as m from financial_lines
    where coalesce(_loader_deleted, false) = false and revenue is not null
      and regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') and try_strptime(report_date, '%Y-%m-%d') is not null
    union
    select strftime(feedback_date, '%Y-%m') from feedback where coalesce(_loader_deleted, false) = false and feedback_date is not null)
union all select 'engineering_health', count(distinct assignee) from issues where coalesce(_loader_deleted, false) = false
