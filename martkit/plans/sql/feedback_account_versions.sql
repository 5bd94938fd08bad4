-- Each feedback row with the last account version before the end of its date, else the first.
with versions as (
    select *, row_number() over (partition by id order by _loader_synced, last_modified_date) as n
    from (select distinct * from accounts)
), feed as (
    select _row, customer_id, feedback_date, row_number() over () as r
    from feedback where coalesce(_loader_deleted, false) = false
), picked as (
    select f.r, coalesce(max(v.n) filter (where timezone('UTC', v._loader_synced) < f.feedback_date + interval 1 day), 1) as n
    from feed f join versions v on v.id = f.customer_id
    where f.feedback_date is not null
    group by f.r
)
select f._row as feedback_row_id, f.customer_id, f.feedback_date, v.type as account_type, v.industry, v.billing_country,
    case when v.id is not null then coalesce(v.is_deleted, false) or coalesce(v._loader_deleted, false) end as is_deleted_version,
    v._loader_synced as valid_from
from feed f left join picked p on p.r = f.r left join versions v on v.id = f.customer_id and v.n = p.n
