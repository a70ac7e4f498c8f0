-- Distinct currency and channel spellings; duplicate when another spelling has the same lower(trim()) code.
with spellings as (
  select distinct 'currency' as column_name, currency as spelling from trade_flow
  union
  select distinct 'channel', channel from trade_flow
), counted as (
  select column_name, spelling,
         count(*) over (partition by column_name, lower(trim(spelling))) as num
  from spellings
)
select column_name, spelling, num,
       case when num > 1 then 'duplicate' else 'unique' end as result,
       case when num > 1 then 'row or key occurs more than once' else '' end as basis
from counted
