-- Rows read, dropped as deleted, dropped for missing revenue, and kept, per source.
with u as (
    select 'accounts' as source_name, count(*) as rows_read,
        count(*) filter (where is_deleted is true or _loader_deleted is true) as dropped_deleted,
        0 as dropped_other from accounts
    union all select 'feedback', count(*), count(*) filter (where _loader_deleted is true), 0 from feedback
    union all select 'sessions', count(*), count(*) filter (where _loader_deleted is true), 0 from sessions
    union all select 'issues', count(*), count(*) filter (where _loader_deleted is true), 0 from issues
    union all select 'financial_lines', count(*), count(*) filter (where _loader_deleted is true),
        count(*) filter (where _loader_deleted is not true and revenue is null) from financial_lines
)
select source_name, rows_read, dropped_deleted, cast(dropped_other as bigint) as dropped_other,
    rows_read - dropped_deleted - dropped_other as rows_kept
from u
