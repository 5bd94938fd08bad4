-- Staged feedback: live rows with a rating category and the comment stripped of spaces.
select
    _row as feedback_row_id, feedback_id, customer_id, product_id, rating,
    case when rating >= 4 then 'Positive' when rating = 3 then 'Neutral'
         when rating <= 2 then 'Negative' else 'Unknown0' end as rating_category,
    nullif(trim(comment, ' '), '') as comment,
    nullif(trim(comment, ' '), '') is not null as has_comment,
    feedback_date,
    _loader_synced as synced_at
from feedback
where coalesce(_loader_deleted, false) = false
