-- Latest synced version of each account id (then latest modification; remaining ties by
-- the other columns, greatest first), dropped when that version is deleted.
with ranked as (
    select *, row_number() over (
        partition by id
        order by _loader_synced desc, last_modified_date desc, name desc nulls last, type desc nulls last,
                 owner_id desc nulls last, parent_id desc nulls last, industry desc nulls last,
                 annual_revenue desc nulls last, number_of_employees desc nulls last, billing_city desc nulls last,
                 billing_state desc nulls last, billing_country desc nulls last, billing_postal_code desc nulls last,
                 phone desc nulls last, website desc nulls last, account_source desc nulls last, rating desc nulls last,
                 sla_c desc nulls last, customer_priority_c desc nulls last, active_c desc nulls last,
                 created_date desc nulls last, last_activity_date desc nulls last, last_viewed_date desc nulls last,
                 is_deleted desc nulls last, _loader_deleted desc nulls last) as rn
    from accounts
)
select id as account_id, name as account_name, type as account_type, owner_id,
    parent_id as parent_account_id, industry, annual_revenue, billing_country, account_source,
    cast(date_diff('day', cast(timezone('UTC', created_date) as date), date '2024-02-01') as integer) as account_age_days,
    created_date as created_at, last_modified_date as last_modified_at, _loader_synced as synced_at
from ranked
where rn = 1 and coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
