-- gmv and refund_amt in [0, 10000000], reading NULL as 0.0; NaN fails.
with checked as (
  select merchant_id, gmv, refund_amt,
         coalesce(not isnan(coalesce(gmv, 0)) and coalesce(gmv, 0) between 0 and 10000000
              and not isnan(coalesce(refund_amt, 0)) and coalesce(refund_amt, 0) between 0 and 10000000, false) as ok
  from merchant_daily
)
select merchant_id, gmv, refund_amt,
       case when ok then 'in_range' else 'out_of_range' end as result,
       case when ok then '' else 'value lies outside the allowed range' end as basis
from checked
