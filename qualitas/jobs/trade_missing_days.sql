-- Every day of March and April 2024, present when some feed row's normalized dt equals it.
with days as (
  select strftime(d, '%Y%m%d') as period
  from generate_series(date '2024-03-01', date '2024-04-30', interval 1 day) g(d)
), seen as (
  select distinct replace(replace(dt, '-', ''), '/', '') as period from trade_flow
)
select days.period, case when seen.period is null then 0 else 1 end as tag,
       case when seen.period is null then 'missing' else 'present' end as result,
       case when seen.period is null then 'period has no rows' else '' end as basis
from days left join seen on days.period = seen.period
