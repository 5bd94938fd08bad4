-- Per session id the latest synced version (ties by user id, then delete flag), kept when
-- not deleted, with the token replaced by a constant.
with ranked as (
    select *, row_number() over (
        partition by _id
        order by _loader_synced desc, user_id desc nulls last, _loader_deleted desc nulls last) as rn
    from sessions
)
select _id as session_id, user_id, '[REDACTED]' as jwt_masked, _loader_synced as synced_at
from ranked where rn = 1 and coalesce(_loader_deleted, false) = false
