-- Row counts of the five staged tables.
select 'stg_accounts' as table_name, count(*) as row_count from accounts where coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
union all select 'stg_feedback', count(*) from feedback where coalesce(_loader_deleted, false) = false
union all select 'stg_sessions', count(*) from sessions where coalesce(_loader_deleted, false) = false
union all select 'stg_issues', count(*) from issues where coalesce(_loader_deleted, false) = false
union all select 'stg_financials', count(*) from financial_lines where coalesce(_loader_deleted, false) = false and revenue is not null
