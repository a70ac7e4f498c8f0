-- Each rank of the amounts loaded in hour 2024030110 within 0.8x to 1.2x of the same rank in 2024030109.
with cur as (
  select amount, row_number() over (order by amount nulls first) as rn from trade_flow where hr = '2024030110'
), pri as (
  select amount as x, row_number() over (order by amount nulls first) as rn from trade_flow where hr = '2024030109'
), labelled as (
  select coalesce(cur.rn, pri.rn) as rn, cur.amount,
         case when pri.x is null then null
              when coalesce(cur.amount is not null and not isnan(cur.amount) and not isnan(pri.x)
                            and cur.amount >= pri.x * 0.8 and cur.amount <= pri.x * 1.2, false) then 'in_range'
              else 'out_of_range' end as result
  from cur full outer join pri on cur.rn = pri.rn
)
select rn, amount, result,
       case when result = 'out_of_range' then 'value lies outside the allowed range' else '' end as basis
from labelled
