-- The eight checks of the daily trade audit for every day from 2024-03-01 to 2024-04-30 by itself.
with days as (
  select strftime(d, '%Y%m%d') as period, cast(epoch_ms(d + interval 1 day) as varchar) as qt_version
  from generate_series(timestamp '2024-03-01', timestamp '2024-04-30', interval 1 day) g(d)
), feed as (
  select t.* from trade_flow t join days on t.dt = days.period
), ranked as (
  select dt, amount, row_number() over (partition by dt order by amount) as rn, count(*) over (partition by dt) as n
  from feed where amount is not null and not isnan(amount)
), fences as (
  select dt, min(amount) filter (where 4 * rn >= n) as q1, min(amount) filter (where 4 * rn >= 3 * n) as q3 from ranked group by dt
), bounded as (
  select dt, fee, amount, amount * 0.001 as lo, amount * 0.01 as hi from feed
), labelled as (
  select 1 as item, dt, case when amount between 0 and 50000 and fee between 0 and 50000 then 'ok' else 'bad' end as result from feed
  union all
  select 2, dt, case when amount is null then null
                     when not isnan(amount) and not isnan(coalesce(fee, 0)) and coalesce(fee between lo and hi, false) then 'ok' else 'bad' end from bounded
  union all
  select 3, dt, case when account_no is null then 'bad' else 'ok' end from feed
  union all
  select 4, f.dt, case when amount is null then null
                       when not isnan(amount) and (amount < q1 - 1.5 * (q3 - q1) or amount > q3 + 1.5 * (q3 - q1)) then 'bad' else 'ok' end
  from feed f left join fences using (dt)
  union all
  select 5, dt, case when count(*) over (partition by dt, trade_id, merchant_id, amount, status, load_time) > 1 then 'bad' else 'ok' end from feed
  union all
  select 6, dt, case when count(*) over (partition by dt, trade_id) > 1 then 'bad' else 'ok' end from feed
  union all
  select 7, period, case when period in (select replace(dt, '-', '') from trade_flow) then 'ok' else 'bad' end from days
  union all
  select 8, dt, case when count(distinct side) = 2 then 'ok' else 'bad' end
  from (
    select dt, trade_id, amount, status, 1 as side from feed
    union all
    select m.dt, trade_id, amount, status, 2 from trade_mirror m join days on m.dt = days.period
  ) group by dt, trade_id, amount, status
), counts as (
  select item, dt, count(*) as total, count(*) filter (where result = 'bad') as failed, count(*) filter (where result is null) as unknown
  from labelled group by item, dt
)
select i.item::bigint as rule_item_id, period, coalesce(total, 0)::bigint as total, coalesce(failed, 0)::bigint as failed,
       coalesce(unknown, 0)::bigint as unknown, case when total > 0 and 10 * failed <= total then 'pass' else 'fail' end as qt_summary, qt_version
from days cross join generate_series(1, 8) i(item)
left join counts c on c.item = i.item and c.dt = days.period
