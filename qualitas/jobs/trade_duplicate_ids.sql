-- Every feed row whose trade_id occurs more than once, with the key's row count.
with counted as (
  select trade_id, status, load_time, count(*) over (partition by trade_id) as num from trade_flow
)
select trade_id, status, load_time, num,
       case when num > 1 then 'duplicate' else 'unique' end as result,
       case when num > 1 then 'row or key occurs more than once' else '' end as basis
from counted
