-- Verdict of the fee check: failed <= 10% of all rows, unknown rows count only in the total.
with checked as (
  select case when amount is null then null
              when coalesce(fee is not null and not isnan(fee) and not isnan(amount)
                            and fee >= amount * 0.001 and fee <= amount * 0.01, false) then 'in_range'
              else 'out_of_range' end as result
  from trade_flow
), counts as (
  select count(*) as total,
         count(*) filter (where result = 'out_of_range') as failed,
         count(*) filter (where result is null) as unknown
  from checked
)
select total, failed, unknown,
       case when total > 0 and failed <= 0.1 * total then 'pass' else 'fail' end as qt_summary
from counts
