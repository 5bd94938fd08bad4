-- Dirt in live feedback rows per UTC sync month.
select strftime(timezone('UTC', _loader_synced), '%Y-%m') as month,
    count(*) as rows,
    count(*) filter (where rating is null) as null_rating,
    count(*) filter (where rating is not null and rating not between 1 and 5) as out_of_range_rating,
    count(*) filter (where comment is not null and trim(comment, ' ') = '') as blank_comment,
    count(*) filter (where customer_id is null) as null_customer,
    count(*) filter (where customer_id is not null and not regexp_full_match(customer_id, '[A-Za-z0-9]{18}')) as malformed_customer,
    count(*) filter (where product_id is null) as null_product
from feedback
where coalesce(_loader_deleted, false) = false
group by 1
