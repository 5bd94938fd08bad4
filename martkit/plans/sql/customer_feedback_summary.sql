-- Feedback per customer id as stored: counts by sentiment, exact mean rating (2 decimals),
-- shares with a double quotient rounded to 1 decimal, dates, distinct products, net score.
with f as (
    select customer_id, product_id, rating, nullif(trim(comment, ' '), '') is not null as has_comment, feedback_date
    from feedback where coalesce(_loader_deleted, false) = false
), g as (
    select customer_id,
        count(*) as total_feedback_count,
        sum(rating) as rating_sum, count(rating) as rated,
        count(*) filter (where rating >= 4) as positive_feedback_count,
        count(*) filter (where rating = 3) as neutral_feedback_count,
        count(*) filter (where rating <= 2) as negative_feedback_count,
        count(*) filter (where has_comment) as commented_feedback_count,
        min(feedback_date) as first_feedback_date,
        max(feedback_date) as last_feedback_date,
        count(distinct product_id) as distinct_products_rated
    from f group by customer_id
)
select customer_id, total_feedback_count,
    case when rated > 0 then sign(rating_sum) * ((abs(cast(rating_sum as hugeint)) * 200 + rated) // (2 * rated)) / 100.0 end as avg_rating,
    positive_feedback_count, neutral_feedback_count, negative_feedback_count,
    cast(round(cast(cast(cast(positive_feedback_count as double) / cast(total_feedback_count as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as positive_feedback_pct,
    commented_feedback_count, first_feedback_date, last_feedback_date, distinct_products_rated,
    cast(round(cast(cast(cast(positive_feedback_count - negative_feedback_count as double) / cast(total_feedback_count as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as nps_proxy
from g
