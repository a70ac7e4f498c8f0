-- Repeated trade ids with their row count and number of distinct full-row versions.
with versions as (
  select trade_id, count(*) as n
  from trade_flow
  group by trade_id, merchant_id, account_no, amount, fee, currency, channel, status,
           trade_time, load_time, dt, hr, remark
)
select trade_id, sum(n)::bigint as num, count(*) as versions
from versions group by trade_id having sum(n) > 1
