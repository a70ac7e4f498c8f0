-- Trades whose amount is NULL or NaN.
select trade_id, amount,
       case when amount is null or isnan(amount) then 'null_value' else 'not_null' end as result,
       case when amount is null or isnan(amount) then 'value is NULL (or NaN where NaN counts as missing)' else '' end as basis
from trade_flow
