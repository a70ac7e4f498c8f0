-- JSON of each null-checked row's sample columns (a NULL field is left out).
select case when account_no is null then json_object('trade_id', trade_id)
            else json_object('trade_id', trade_id, 'account_no', account_no) end as qt_sample,
       case when account_no is null then 'null_value' else 'not_null' end as qt_result
from trade_flow
