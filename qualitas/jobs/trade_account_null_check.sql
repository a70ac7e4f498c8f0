-- Trades without a payer account; empty text is a value.
select trade_id, account_no,
       case when account_no is null then 'null_value' else 'not_null' end as result,
       case when account_no is null then 'value is NULL (or NaN where NaN counts as missing)' else '' end as basis
from trade_flow
