-- One row per distinct synced version of each account, valid from its sync time until the
-- next version's (ordered by sync time, then modification time).
with v as (select distinct * from accounts)
select id as account_id, name as account_name, type as account_type, owner_id, industry, billing_country,
    coalesce(is_deleted, false) or coalesce(_loader_deleted, false) as is_deleted_version,
    _loader_synced as valid_from,
    lead(_loader_synced) over (partition by id order by _loader_synced, last_modified_date) as valid_to,
    lead(_loader_synced) over (partition by id order by _loader_synced, last_modified_date) is null as is_current
from v
