-- Per loader row number the latest synced version (remaining ties by the other columns,
-- greatest first), dropped if deleted, staged like the feedback staging job.
with ranked as (
    select *, row_number() over (
        partition by _row
        order by _loader_synced desc, feedback_id desc nulls last, customer_id desc nulls last,
                 product_id desc nulls last, rating desc nulls last, comment desc nulls last,
                 feedback_date desc nulls last, _loader_deleted desc nulls last) as rn
    from feedback
)
select _row as feedback_row_id, feedback_id, customer_id, product_id, rating,
    case when rating >= 4 then 'Positive' when rating = 3 then 'Neutral'
         when rating <= 2 then 'Negative' else 'Unknown0' end as rating_category,
    nullif(trim(comment, ' '), '') as comment,
    nullif(trim(comment, ' '), '') is not null as has_comment,
    feedback_date, _loader_synced as synced_at
from ranked where rn = 1 and coalesce(_loader_deleted, false) = false
