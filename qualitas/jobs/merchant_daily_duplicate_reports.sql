-- Reports whose (merchant_id, dt) pair occurs more than once, with the pair's row count.
with counted as (
  select merchant_id, dt, gmv, report_time, count(*) over (partition by merchant_id, dt) as num
  from merchant_daily
)
select merchant_id, dt, gmv, report_time, num,
       case when num > 1 then 'duplicate' else 'unique' end as result,
       case when num > 1 then 'row or key occurs more than once' else '' end as basis
from counted
