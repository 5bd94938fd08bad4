-- Each sign-in starts a new run unless it comes less than 30 minutes after the user's last one.
with signins as (
    select distinct user_id, _id, to_timestamp(cast('0x' || substr(_id, 1, 8) as bigint)) as t
    from sessions where regexp_matches(substr(_id, 1, 8), '^[0-9a-fA-F]{8}$')
), marked as (
    select *, case when t - lag(t) over (partition by user_id order by t, _id) < interval 30 minute then 0 else 1 end as starts from signins
), numbered as (
    select *, sum(starts) over (partition by user_id order by t, _id) as run from marked
)
select user_id, min(t) as burst_start, max(t) as burst_end, count(*) as signins
from numbered group by user_id, run having count(*) >= 2
