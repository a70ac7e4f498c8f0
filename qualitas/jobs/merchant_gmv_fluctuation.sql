-- Each rank of 2024-03-15 gmv within 0.5x to 1.5x of the same rank a day earlier.
with cur as (
  select gmv, row_number() over (order by gmv nulls first) as rn from merchant_daily where dt = '20240315'
), pri as (
  select gmv as x, row_number() over (order by gmv nulls first) as rn from merchant_daily where dt = '20240314'
), labelled as (
  select coalesce(cur.rn, pri.rn) as rn, cur.gmv,
         case when pri.x is null then null
              when coalesce(cur.gmv is not null and not isnan(cur.gmv) and not isnan(pri.x)
                            and cur.gmv >= pri.x * 0.5 and cur.gmv <= pri.x * 1.5, false) then 'in_range'
              else 'out_of_range' end as result
  from cur full outer join pri on cur.rn = pri.rn
)
select rn, gmv, result,
       case when result = 'out_of_range' then 'value lies outside the allowed range' else '' end as basis
from labelled
