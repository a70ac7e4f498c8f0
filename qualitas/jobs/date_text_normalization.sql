-- Distinct date texts of the feed and the catalog windows with '-' and '/' removed.
with texts as (
  select dt as raw from trade_flow
  union select start_date from rule_periods
  union select end_date from rule_periods
)
select raw, replace(replace(raw, '-', ''), '/', '') as period from texts where raw is not null
