-- Day-over-day gmv fluctuation (0.5x to 1.5x, ranks paired) for every day from 2024-03-02 to 2024-04-30.
with days as (
  select strftime(d, '%Y%m%d') as period
  from generate_series(date '2024-03-02', date '2024-04-30', interval 1 day) g(d)
), cur as (
  select dt as period, gmv, row_number() over (partition by dt order by gmv nulls first) as rn
  from merchant_daily where dt between '20240302' and '20240430'
), pri as (
  select strftime(try_strptime(dt, '%Y%m%d') + interval 1 day, '%Y%m%d') as period, gmv as x,
         row_number() over (partition by dt order by gmv nulls first) as rn
  from merchant_daily where dt between '20240301' and '20240429'
), labelled as (
  select coalesce(cur.period, pri.period) as period,
         case when pri.x is null then null
              when coalesce(cur.gmv is not null and not isnan(cur.gmv) and not isnan(pri.x)
                            and cur.gmv >= pri.x * 0.5 and cur.gmv <= pri.x * 1.5, false) then 'in_range'
              else 'out_of_range' end as result
  from cur full outer join pri on cur.period = pri.period and cur.rn = pri.rn
), counts as (
  select period, count(*) as total,
         count(*) filter (where result = 'out_of_range') as failed,
         count(*) filter (where result is null) as unknown
  from labelled group by period
)
select days.period, coalesce(total, 0)::bigint as total, coalesce(failed, 0)::bigint as failed,
       coalesce(unknown, 0)::bigint as unknown,
       case when coalesce(total, 0) > 0 and coalesce(failed, 0) <= 0.1 * total then 'pass' else 'fail' end as qt_summary
from days left join counts on days.period = counts.period
