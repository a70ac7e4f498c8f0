-- Overview record of item 7: missing days of the feed over March 2024.
with days as (
  select strftime(d, '%Y%m%d') as period
  from generate_series(date '2024-03-01', date '2024-03-31', interval 1 day) g(d)
), seen as (
  select distinct replace(replace(dt, '-', ''), '/', '') as period from trade_flow
), counts as (
  select count(*) as total, count(*) filter (where seen.period is null) as failed
  from days left join seen on days.period = seen.period
)
select md5('trade_daily_audit-7-deletionDateCheck-scene1-1705276800000') as qt_hc,
       'trade_daily_audit' as qt_rule, 'BasicKind' as qt_category, 'deletionDateCheck' as qt_method,
       'scene1' as qt_scene, 'select dt from trade_flow' as qt_content, 'dt' as qt_object,
       case when total > 0 and failed <= 0.1 * total then 'pass' else 'fail' end as qt_summary,
       '1705276800000' as qt_version, '20240115' as qt_date
from counts
