-- Rows, distinct rows and copies removed per synced source.
with u as (
    select 'accounts' as source_name, (select count(*) from accounts) as rows_in,
           (select count(*) from (select distinct * from accounts)) as rows_out
    union all select 'feedback', (select count(*) from feedback), (select count(*) from (select distinct * from feedback))
    union all select 'sessions', (select count(*) from sessions), (select count(*) from (select distinct * from sessions))
    union all select 'issues', (select count(*) from issues), (select count(*) from (select distinct * from issues))
    union all select 'financial_lines', (select count(*) from financial_lines), (select count(*) from (select distinct * from financial_lines))
)
select source_name, rows_in, rows_out, rows_in - rows_out as copies_removed from u
