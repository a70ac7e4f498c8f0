-- Distinct (trade_id, amount, status) rows of 2024-03-10 in the feed and its copy (NULL equal to NULL).
with flow as (
  select trade_id, amount, status,
         row_number() over (order by trade_id nulls first, amount nulls first, status nulls first) as rn
  from trade_flow where replace(replace(dt, '-', ''), '/', '') = '20240310'
), mirror as (
  select trade_id, amount, status,
         row_number() over (order by trade_id nulls first, amount nulls first, status nulls first) as rn
  from trade_mirror where dt = '20240310'
), f as (
  select trade_id, amount, status, list(rn order by rn) as rn_flow from flow group by trade_id, amount, status
), m as (
  select trade_id, amount, status, list(rn order by rn) as rn_mirror from mirror group by trade_id, amount, status
), joined as (
  select case when f.rn_flow is not null then f.trade_id else m.trade_id end as trade_id,
         case when f.rn_flow is not null then f.amount else m.amount end as amount,
         case when f.rn_flow is not null then f.status else m.status end as status,
         f.rn_flow, m.rn_mirror
  from f full outer join m on f.trade_id is not distinct from m.trade_id and f.amount is not distinct from m.amount and f.status is not distinct from m.status
)
select trade_id, amount, status, rn_flow, rn_mirror,
       case when rn_flow is not null and rn_mirror is not null then 'same' else 'different' end as result,
       case when rn_flow is not null and rn_mirror is not null then '' else 'row is present in only one of the two compared datasets' end as basis
from joined
