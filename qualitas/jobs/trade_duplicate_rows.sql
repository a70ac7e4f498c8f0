-- Every copy of a repeated (trade_id, merchant_id, amount, status, load_time) row, with its copy count.
with counted as (
  select trade_id, merchant_id, amount, status, load_time,
         count(*) over (partition by trade_id, merchant_id, amount, status, load_time) as num
  from trade_flow
)
select trade_id, merchant_id, amount, status, load_time, num,
       case when num > 1 then 'duplicate' else 'unique' end as result,
       case when num > 1 then 'row or key occurs more than once' else '' end as basis
from counted
