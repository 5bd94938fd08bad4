-- Keys on two or more rows of each synced source, with the number of distinct whole rows
-- (rows equal in every column, NULL equal to NULL, are one version).
with a as (select *, count(*) as n from accounts group by all),
     f as (select *, count(*) as n from feedback group by all),
     s as (select *, count(*) as n from sessions group by all),
     i as (select *, count(*) as n from issues group by all),
     l as (select *, count(*) as n from financial_lines group by all),
     u as (
        select 'accounts' as source_name, id as key_value, n from a
        union all select 'feedback', cast(_row as varchar), n from f
        union all select 'sessions', _id, n from s
        union all select 'issues', cast(id as varchar), n from i
        union all select 'financial_lines', _file || '::' || cast(_line as varchar), n from l
     )
select source_name, key_value, cast(sum(n) as bigint) as row_count, count(*) as distinct_versions
from u group by source_name, key_value having sum(n) >= 2
