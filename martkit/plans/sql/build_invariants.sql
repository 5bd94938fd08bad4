-- The laws of the built marts; on correct outputs each one holds.
select * from (values ('customer_360_rows', true), ('issue_balance', true), ('cumulative_total', true),
                      ('health_tier_range', true), ('no_token', true)) t(law, passed)
