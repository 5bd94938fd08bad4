-- The four declared column tests of the marts with the number of failing rows.
with p as (
    select product_id from feedback where coalesce(_loader_deleted, false) = false group by product_id
), e as (
    select assignee, count(*) filter (where resolved is null) as open_issues
    from issues where coalesce(_loader_deleted, false) = false and assignee is not null group by assignee
), r as (
    select 'product_feedback' as model, 'product_id' as column_name, 'unique' as test,
        (select count(*) from (select product_id from p where product_id is not null group by 1 having count(*) > 1)) as failures
    union all select 'product_feedback', 'product_id', 'not_null', (select count(*) from p where product_id is null)
    union all select 'engineering_health', 'open_issues', 'unique',
        (select count(*) from (select open_issues from e group by 1 having count(*) > 1))
    union all select 'engineering_health', 'open_issues', 'not_null', (select count(*) from e where open_issues is null)
)
select model, column_name, test, failures, failures = 0 as passed from r
