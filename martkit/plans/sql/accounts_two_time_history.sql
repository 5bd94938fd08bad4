-- Every moment at which knowledge of an account changes, with each version's end of validity
-- as known from then on; neighbouring moments with the same end are joined.
with versions as (
    select id, last_modified_date as m, _loader_synced as s, any_value(type) as type, any_value(industry) as industry,
        any_value(billing_country) as country,
        any_value(coalesce(is_deleted, false) or coalesce(_loader_deleted, false)) as deleted
    from accounts group by id, last_modified_date, _loader_synced
), moments as (
    select id, s as k, lead(s) over (partition by id order by s) as next from (select distinct id, s from versions)
), known as (
    select v.*, t.k, t.next, (select min(w.m) from versions w where w.id = v.id and w.m > v.m and w.s <= t.k) as valid_to
    from versions v join moments t on t.id = v.id and t.k >= v.s
    where not exists (select 1 from versions w where w.id = v.id and w.m = v.m and w.s > v.s and w.s <= t.k)
)
select id as account_id, type as account_type, industry, country as billing_country, deleted as is_deleted_version,
    m as valid_from, valid_to, min(k) as known_from, case when bool_or(next is null) then null else max(next) end as known_to
from known group by id, type, industry, country, deleted, m, s, valid_to
