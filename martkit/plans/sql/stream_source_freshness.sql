-- Latest load time and rows read per source, deleted rows included.
select 'accounts' as source_name, max(_loader_synced) as latest_synced_at, count(*) as row_count from accounts
union all select 'feedback', max(_loader_synced), count(*) from feedback
union all select 'sessions', max(_loader_synced), count(*) from sessions
union all select 'issues', max(_loader_synced), count(*) from issues
union all select 'financial_lines', max(_loader_synced), count(*) from financial_lines
