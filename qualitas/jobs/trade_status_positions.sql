-- Distinct (trade_id, status) rows with the ascending positions their copies hold.
with numbered as (
  select trade_id, status, row_number() over (order by trade_id, status nulls first) as rn
  from trade_flow
)
select trade_id, status, list(rn order by rn) as rn from numbered group by trade_id, status
