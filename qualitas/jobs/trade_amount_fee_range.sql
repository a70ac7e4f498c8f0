-- Amount and fee of each trade in [0, 50000]; NULL and NaN fail.
with checked as (
  select trade_id, amount, fee,
         coalesce(amount is not null and not isnan(amount) and amount between 0 and 50000
              and fee is not null and not isnan(fee) and fee between 0 and 50000, false) as ok
  from trade_flow
)
select trade_id, amount, fee,
       case when ok then 'in_range' else 'out_of_range' end as result,
       case when ok then '' else 'value lies outside the allowed range' end as basis
from checked
