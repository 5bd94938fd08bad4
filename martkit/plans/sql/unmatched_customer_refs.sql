-- Customer references in live feedback and sessions that equal no live account id, with
-- how often each occurs and whether trimming or the 15-character id form would match.
with acc as (
    select distinct id as aid from accounts
    where coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false and id is not null
), refs as (
    select 'feedback' as source_name, customer_id as customer_ref, count(*) as rows
    from feedback where coalesce(_loader_deleted, false) = false and customer_id is not null group by customer_id
    union all
    select 'sessions', user_id, count(*)
    from sessions where coalesce(_loader_deleted, false) = false and user_id is not null group by user_id
)
select source_name, customer_ref, rows,
    (exists (select 1 from acc where aid = trim(customer_ref, ' '))
     or exists (select 1 from acc where substr(aid, 1, 15) = customer_ref)) as looks_fixable
from refs
where customer_ref not in (select aid from acc)
