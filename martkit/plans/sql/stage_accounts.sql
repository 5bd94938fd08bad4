-- Staged CRM accounts: live rows (neither hard- nor soft-deleted), renamed, padded with the
-- fields the loader does not sync, aged in calendar days at the clock 2024-02-01 (UTC).
select
    id as account_id, name as account_name, type as account_type, owner_id,
    parent_id as parent_account_id, industry, annual_revenue, number_of_employees,
    cast(null as integer) as year_started, billing_city, billing_state, billing_country,
    billing_postal_code, phone, website, account_source,
    cast(null as varchar) as rating, cast(null as varchar) as currency_iso_code,
    cast(null as varchar) as customer_priority, cast(null as varchar) as sla_tier,
    cast(null as varchar) as sla_serial_number, cast(null as date) as sla_expiration_date,
    cast(null as boolean) as upsell_opportunity, cast(null as integer) as number_of_locations,
    false as is_active,
    cast(date_diff('day', cast(timezone('UTC', created_date) as date), date '2024-02-01') as integer) as account_age_days,
    created_date as created_at,
    last_modified_date as last_modified_at,
    timezone('UTC', cast(last_activity_date as timestamp)) as last_activity_date,
    last_viewed_date,
    _loader_synced as synced_at
from accounts
where coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
