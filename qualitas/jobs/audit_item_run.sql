-- Detail records of item 3 (account null check over March) at the fixed run time.
select md5('trade_daily_audit-3-nullCheck-scene1-1705276800000') as qt_hc,
       case when account_no is null then json_object('trade_id', trade_id)
            else json_object('trade_id', trade_id, 'account_no', account_no) end as qt_sample,
       case when account_no is null then 'null_value' else 'not_null' end as qt_result,
       case when account_no is null then 'value is NULL (or NaN where NaN counts as missing)' else '' end as judgment_basis,
       '1705276800000' as qt_version, '20240115' as qt_date, '20240301' as start_date, '20240331' as end_date
from trade_flow where dt between '20240301' and '20240331'
