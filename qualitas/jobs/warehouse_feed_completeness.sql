-- Missing days of trade_flow, trade_mirror and merchant_daily from 2024-03-01 to 2024-04-30.
with days as (
  select strftime(d, '%Y%m%d') as period
  from generate_series(date '2024-03-01', date '2024-04-30', interval 1 day) g(d)
), feeds as (
  select 'trade_flow' as feed union all select 'trade_mirror' union all select 'merchant_daily'
), seen as (
  select distinct 'trade_flow' as feed, replace(replace(dt, '-', ''), '/', '') as period from trade_flow
  union
  select distinct 'trade_mirror', replace(replace(dt, '-', ''), '/', '') from trade_mirror
  union
  select distinct 'merchant_daily', replace(replace(dt, '-', ''), '/', '') from merchant_daily
), grid as (
  select feeds.feed, days.period from feeds, days
)
select grid.feed, grid.period, case when seen.period is null then 0 else 1 end as tag,
       case when seen.period is null then 'missing' else 'present' end as result
from grid left join seen on grid.feed = seen.feed and grid.period = seen.period
