-- NULL count of every trade_flow column with a verdict (<= 10% NULL passes).
with counts as (
select 'trade_id' as column_name, count(*) as total, count(*) filter (where trade_id is null) as nulls from trade_flow
union all
select 'merchant_id' as column_name, count(*) as total, count(*) filter (where merchant_id is null) as nulls from trade_flow
union all
select 'account_no' as column_name, count(*) as total, count(*) filter (where account_no is null) as nulls from trade_flow
union all
select 'amount' as column_name, count(*) as total, count(*) filter (where amount is null) as nulls from trade_flow
union all
select 'fee' as column_name, count(*) as total, count(*) filter (where fee is null) as nulls from trade_flow
union all
select 'currency' as column_name, count(*) as total, count(*) filter (where currency is null) as nulls from trade_flow
union all
select 'channel' as column_name, count(*) as total, count(*) filter (where channel is null) as nulls from trade_flow
union all
select 'status' as column_name, count(*) as total, count(*) filter (where status is null) as nulls from trade_flow
union all
select 'trade_time' as column_name, count(*) as total, count(*) filter (where trade_time is null) as nulls from trade_flow
union all
select 'load_time' as column_name, count(*) as total, count(*) filter (where load_time is null) as nulls from trade_flow
union all
select 'dt' as column_name, count(*) as total, count(*) filter (where dt is null) as nulls from trade_flow
union all
select 'hr' as column_name, count(*) as total, count(*) filter (where hr is null) as nulls from trade_flow
union all
select 'remark' as column_name, count(*) as total, count(*) filter (where remark is null) as nulls from trade_flow
)
select column_name, total, nulls,
       case when nulls <= 0.1 * total then 'pass' else 'fail' end as qt_summary
from counts
