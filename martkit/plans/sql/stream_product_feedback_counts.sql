-- Per product: counted rows (each loader row number once, its earliest live version; ties
-- by the greater product and rating), rated rows, rating sum and positive rows.
with ranked as (
    select *, row_number() over (partition by _row order by _loader_synced asc, product_id desc nulls last,
                                                          rating desc nulls last) as rn
    from feedback where coalesce(_loader_deleted, false) = false
)
select product_id, count(*) as reviews, count(rating) as rated,
    cast(coalesce(sum(rating), 0) as bigint) as rating_sum, count(*) filter (where rating >= 4) as positive
from ranked where rn = 1 group by product_id
