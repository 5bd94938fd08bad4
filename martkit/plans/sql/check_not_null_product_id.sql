-- Product mart rows whose product id is NULL: the group of live feedback without a product.
select product_id, count(*) as total_reviews
from feedback
where coalesce(_loader_deleted, false) = false and product_id is null
group by product_id
