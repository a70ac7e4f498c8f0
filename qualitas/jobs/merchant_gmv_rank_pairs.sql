-- gmv of 2024-03-15 and of 2024-03-14 paired by ascending rank (NULLs first, NaN last).
with cur as (
  select gmv, row_number() over (order by gmv nulls first) as rn from merchant_daily where dt = '20240315'
), pri as (
  select gmv as x, row_number() over (order by gmv nulls first) as rn from merchant_daily where dt = '20240314'
)
select coalesce(cur.rn, pri.rn) as rn, cur.gmv, pri.x
from cur full outer join pri on cur.rn = pri.rn
