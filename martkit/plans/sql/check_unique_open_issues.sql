-- Open-issue counts shared by more than one named assignee in the engineering mart.
with m as (
    select assignee, count(*) filter (where resolved is null) as open_issues
    from issues where coalesce(_loader_deleted, false) = false and assignee is not null
    group by assignee
)
select open_issues, count(*) as occurrences from m
where open_issues is not null group by open_issues having count(*) > 1
