-- The 20 users with the most live session rows (ties by user id), with their share of all
-- live rows rounded to 2 decimals.
with g as (
    select user_id, count(*) as active_session_count
    from sessions where coalesce(_loader_deleted, false) = false group by user_id
), total as (
    select count(*) as n from sessions where coalesce(_loader_deleted, false) = false
), r as (
    select cast(row_number() over (order by active_session_count desc, user_id asc) as integer) as rank,
        user_id, active_session_count
    from g where user_id is not null
)
select rank, user_id, active_session_count,
    cast(round(cast(cast(cast(active_session_count as double) / cast(n as double) * 100.0 as varchar) as decimal(38,18)), 2) as double) as share_pct
from r, total where rank <= 20
