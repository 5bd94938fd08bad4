-- Feedback per product id as stored: volume, reviewers, star histogram, sentiment shares,
-- comment rate, dates and a label on the exactly rounded mean rating.
with f as (
    select customer_id, product_id, rating, nullif(trim(comment, ' '), '') is not null as has_comment, feedback_date
    from feedback where coalesce(_loader_deleted, false) = false
), g as (
    select product_id,
        count(*) as total_reviews,
        count(distinct customer_id) as unique_reviewers,
        sum(rating) as rating_sum, count(rating) as rated,
        count(*) filter (where rating = 5) as five_star_count,
        count(*) filter (where rating = 4) as four_star_count,
        count(*) filter (where rating = 3) as three_star_count,
        count(*) filter (where rating = 2) as two_star_count,
        count(*) filter (where rating = 1) as one_star_count,
        count(*) filter (where rating >= 4) as positive_count,
        count(*) filter (where rating = 3) as neutral_count,
        count(*) filter (where rating <= 2) as negative_count,
        count(*) filter (where has_comment) as commented_count,
        min(feedback_date) as first_review_date,
        max(feedback_date) as last_review_date
    from f group by product_id
), r as (
    select *, case when rated > 0 then sign(rating_sum) * ((abs(cast(rating_sum as hugeint)) * 200 + rated) // (2 * rated)) / 100.0 end as avg_rating
    from g
)
select product_id, total_reviews, unique_reviewers, avg_rating, five_star_count, four_star_count,
    three_star_count, two_star_count, one_star_count, positive_count, neutral_count, negative_count,
    cast(round(cast(cast(cast(positive_count as double) / cast(total_reviews as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as positive_pct,
    cast(round(cast(cast(cast(negative_count as double) / cast(total_reviews as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as negative_pct,
    commented_count,
    cast(round(cast(cast(cast(commented_count as double) / cast(total_reviews as double) * 100.0 as varchar) as decimal(38,18)), 1) as double) as comment_rate_pct,
    first_review_date, last_review_date,
    case when avg_rating >= 4 then 'Loved' when avg_rating >= 3 then 'Mixed' else 'Struggling' end as product_sentiment
from r
