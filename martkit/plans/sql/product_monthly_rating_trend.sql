-- Per product and month: reviews, exact mean rating and change against the product's
-- previous month with reviews.
with m as (
    select product_id, strftime(feedback_date, '%Y-%m') as month, count(*) as reviews,
        sum(rating) as s, count(rating) as c
    from feedback
    where coalesce(_loader_deleted, false) = false and feedback_date is not null
    group by all
), r as (
    select *, case when c > 0 then sign(s) * ((abs(cast(s as hugeint)) * 200 + c) // (2 * c)) end as hundredths from m
), w as (
    select *, lag(hundredths) over (partition by product_id order by month) as prev_h from r
)
select product_id, month, reviews, hundredths / 100.0 as avg_rating, prev_h / 100.0 as prev_avg_rating,
    (hundredths - prev_h) / 100.0 as rating_change
from w
