-- Merchant names of every trade from the master (one row per match); NULL exposes unknown merchants.
select t.trade_id, t.merchant_id, m.merchant_name,
       case when m.merchant_name is null then 'null_value' else 'not_null' end as result,
       case when m.merchant_name is null then 'value is NULL (or NaN where NaN counts as missing)' else '' end as basis
from trade_flow t left join merchant_profile m on t.merchant_id = m.merchant_id
