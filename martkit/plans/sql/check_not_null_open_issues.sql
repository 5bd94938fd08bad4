-- Engineering mart rows whose open-issue count is NULL (a count never is).
with m as (
    select assignee, count(*) filter (where resolved is null) as open_issues
    from issues where coalesce(_loader_deleted, false) = false and assignee is not null
    group by assignee
)
select assignee, open_issues from m where open_issues is null
