-- Every live feedback row with the account that its customer id stands for: as it is, without
-- surrounding spaces, or as the first 15 characters of exactly one account id.
with ids as (
    select distinct id as account_id from accounts
    where id is not null and coalesce(is_deleted, false) = false and coalesce(_loader_deleted, false) = false
), live as (
    select _row, customer_id, trim(customer_id, ' ') as trimmed from feedback where coalesce(_loader_deleted, false) = false
), short as (
    select left(account_id, 15) as prefix, min(account_id) as account_id from ids group by 1 having count(*) = 1
)
select _row as feedback_row_id, customer_id, coalesce(e.account_id, t.account_id, s.account_id) as account_id,
    case when e.account_id is not null then 'exact' when t.account_id is not null then 'trimmed'
         when s.account_id is not null then 'short' else 'none' end as match
from live
left join ids e on e.account_id = customer_id
left join ids t on t.account_id = trimmed
left join short s on s.prefix = trimmed and length(trimmed) = 15
