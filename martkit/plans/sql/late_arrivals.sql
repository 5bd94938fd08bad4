-- Rows loaded long after their event, per source and event month: feedback events are the
-- feedback day at 00:00 UTC (late after 7 days); session events are the creation second in
-- the first 8 hex digits of the id (late after 72 hours).
with fb as (
    select timezone('UTC', cast(feedback_date as timestamp)) as ev, _loader_synced as syn from feedback
    where feedback_date is not null
), ss as (
    select to_timestamp(cast(('0x' || substr(_id, 1, 8)) as bigint)) as ev, _loader_synced as syn from sessions
    where regexp_full_match(substr(_id, 1, 8), '[0-9a-fA-F]{8}')
), lags as (
    select 'feedback' as source_name, strftime(timezone('UTC', ev), '%Y-%m') as event_month,
           epoch_us(syn) - epoch_us(ev) as lag, 168 as late_hours from fb
    union all
    select 'sessions', strftime(timezone('UTC', ev), '%Y-%m'), epoch_us(syn) - epoch_us(ev), 72 from ss
)
select source_name, event_month, count(*) as rows,
    count(*) filter (where lag > late_hours * cast(3600000000 as bigint)) as late_rows,
    cast(floor(max(lag) / 3600000000.0) as bigint) as max_lag_hours
from lags where lag is not null
group by source_name, event_month
