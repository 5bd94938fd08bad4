-- Staged sessions: live rows, the token replaced by a constant.
select _id as session_id, user_id, '[REDACTED]' as jwt_masked, true as is_active,
       _loader_synced as synced_at
from sessions
where coalesce(_loader_deleted, false) = false
