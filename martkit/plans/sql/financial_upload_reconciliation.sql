-- Per file and upload: live lines, revenue, number of uploads of the file, whether this is
-- the latest upload and the revenue change against the previous upload.
with u as (
    select _file as source_file, _modified as modified, count(*) as lines,
        cast(coalesce(sum(revenue), 0) as decimal(38,2)) as revenue
    from financial_lines where coalesce(_loader_deleted, false) = false group by all
)
select source_file, modified, lines, revenue,
    count(*) over (partition by source_file) as versions,
    modified = arg_max(modified, (try_cast(modified as timestamptz), modified)) over (partition by source_file) as is_latest,
    cast(revenue - lag(revenue) over (partition by source_file order by try_cast(modified as timestamptz) asc nulls first, modified) as decimal(38,2)) as revenue_change
from u
