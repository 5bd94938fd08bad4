-- Rows of staged feedback per month of the feedback date and of staged sessions per month
-- of the sync time (NULL month for undated rows).
select 'stg_feedback' as table_name, strftime(feedback_date, '%Y-%m') as month, count(*) as row_count
from feedback where coalesce(_loader_deleted, false) = false group by 2
union all
select 'stg_sessions', strftime(timezone('UTC', _loader_synced), '%Y-%m'), count(*)
from sessions where coalesce(_loader_deleted, false) = false group by 2
