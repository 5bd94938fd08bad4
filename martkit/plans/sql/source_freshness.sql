-- Latest load time, rows and whole seconds of age at 2024-02-01 00:00 UTC, per source.
with u as (
    select 'accounts' as source_name, max(_loader_synced) as latest_synced_at, count(*) as row_count from accounts
    union all select 'feedback', max(_loader_synced), count(*) from feedback
    union all select 'sessions', max(_loader_synced), count(*) from sessions
    union all select 'issues', max(_loader_synced), count(*) from issues
    union all select 'financial_lines', max(_loader_synced), count(*) from financial_lines
)
select source_name, latest_synced_at, row_count,
    cast(floor((epoch_us(timestamptz '2024-02-01 00:00:00+00') - epoch_us(latest_synced_at)) / 1000000.0) as bigint) as age_seconds
from u
