-- Fee between 0.1% and 1% of the same trade's amount; NULL amount is unknown.
with checked as (
  select trade_id, fee, amount,
         case when amount is null then null
              when coalesce(fee is not null and not isnan(fee) and not isnan(amount)
                            and fee >= amount * 0.001 and fee <= amount * 0.01, false) then 'in_range'
              else 'out_of_range' end as result
  from trade_flow
)
select trade_id, fee, amount, result,
       case when result = 'out_of_range' then 'value lies outside the allowed range' else '' end as basis
from checked
