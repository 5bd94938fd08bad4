-- Per event day (creation second in the first 8 hex digits of the id, UTC): distinct
-- sessions, distinct users, and distinct users over the trailing 7 and 30 days.
with s as (
    select cast(timezone('UTC', to_timestamp(cast(('0x' || substr(_id, 1, 8)) as bigint))) as date) as day, _id, user_id
    from sessions where regexp_full_match(substr(_id, 1, 8), '[0-9a-fA-F]{8}')
), days as (
    select day, count(distinct _id) as sessions, count(distinct user_id) as dau from s group by day
), pairs as (
    select distinct day, user_id from s where user_id is not null
)
select d.day, d.sessions, d.dau,
    (select count(distinct user_id) from pairs p where p.day between d.day - 6 and d.day) as wau,
    (select count(distinct user_id) from pairs p where p.day between d.day - 29 and d.day) as mau
from days d
