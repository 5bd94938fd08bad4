-- Live session rows per user id as stored, with first and last load time.
select user_id, count(*) as active_session_count, count(*) > 1 as has_multiple_sessions,
       min(_loader_synced) as first_seen_at, max(_loader_synced) as last_seen_at
from sessions
where coalesce(_loader_deleted, false) = false
group by user_id
