-- Merchant master rows whose merchant_id occurs more than once, with the id's row count.
with counted as (
  select merchant_id, merchant_name, merchant_status, updated_time,
         count(*) over (partition by merchant_id) as num
  from merchant_profile
)
select merchant_id, merchant_name, merchant_status, updated_time, num,
       case when num > 1 then 'duplicate' else 'unique' end as result,
       case when num > 1 then 'row or key occurs more than once' else '' end as basis
from counted
