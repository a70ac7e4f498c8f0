-- Hours from trade time to load time in [0, 24]; NULL trade time fails.
with timed as (
  select trade_id, trade_time, load_time,
         date_diff('microsecond', trade_time, load_time) / 3.6e9 as lateness_hours
  from trade_flow
), checked as (
  select *, coalesce(lateness_hours is not null and not isnan(lateness_hours)
                     and lateness_hours between 0 and 24, false) as ok
  from timed
)
select trade_id, trade_time, load_time, lateness_hours,
       case when ok then 'in_range' else 'out_of_range' end as result,
       case when ok then '' else 'value lies outside the allowed range' end as basis
from checked
