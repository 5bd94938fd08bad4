-- Product ids that occur on more than one row of the product mart (one row per product, so empty).
select product_id, count(*) as occurrences
from (select product_id from feedback where coalesce(_loader_deleted, false) = false group by product_id) m
where product_id is not null
group by product_id having count(*) > 1
