-- Live financial lines staging drops for missing revenue, or keeps without a usable date.
select _file as source_file, _line as line_number, report_date as raw_report_date,
    case when revenue is null then 'missing_revenue' else 'unparseable_date' end as reason
from financial_lines
where coalesce(_loader_deleted, false) = false
  and (revenue is null
       or not coalesce(regexp_full_match(report_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), false)
       or try_strptime(report_date, '%Y-%m-%d') is null)
