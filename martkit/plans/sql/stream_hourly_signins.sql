-- Distinct session ids per user and UTC hour of the id's creation second, hours with at
-- least three sessions.
with s as (
    select distinct _id, user_id,
        date_trunc('hour', timezone('UTC', to_timestamp(cast(('0x' || substr(_id, 1, 8)) as bigint)))) as h
    from sessions where regexp_full_match(substr(_id, 1, 8), '[0-9a-fA-F]{8}')
)
select user_id, timezone('UTC', h) as window_start, count(*) as sessions
from s group by user_id, h having count(*) >= 3
