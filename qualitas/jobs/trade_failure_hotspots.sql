-- Failing rows of five checks by the values of five columns.
with ranked as (
  select amount as v, row_number() over (order by amount) as rn, count(*) over () as n
  from trade_flow where amount is not null and not isnan(amount)
), q as (
  select max(v) filter (where rn = greatest(ceil(0.25 * n), 1)) as q1,
         max(v) filter (where rn = greatest(ceil(0.75 * n), 1)) as q3
  from ranked
), flagged as (
  select merchant_id, currency, channel, status, replace(replace(dt, '-', ''), '/', '') as dt,
         not coalesce(amount between 0 and 50000 and fee between 0 and 50000, false) as range_constant,
         amount is not null and not coalesce(not isnan(fee) and not isnan(amount)
           and fee >= amount * 0.001 and fee <= amount * 0.01, false) as range_expression,
         account_no is null as null_check,
         coalesce(not isnan(amount) and (amount < q1 - 1.5 * (q3 - q1) or amount > q3 + 1.5 * (q3 - q1)), false) as outlier_iqr_exact,
         count(*) over (partition by trade_id) > 1 as duplicate_keys
  from trade_flow, q
), checked as (
  unpivot flagged on range_constant, range_expression, null_check, outlier_iqr_exact, duplicate_keys into name check_name value fails
), cells as (
  select check_name, fails, unnest([
    {'dimension': 'merchant_id', 'value': merchant_id::varchar}, {'dimension': 'currency', 'value': currency},
    {'dimension': 'channel', 'value': channel}, {'dimension': 'status', 'value': status}, {'dimension': 'dt', 'value': dt}
  ], recursive := true)
  from checked
), counts as (
  select check_name, dimension, value, count(*) as total, count(*) filter (where fails) as failed
  from cells group by all
)
select *, rank() over (partition by check_name, dimension order by failed desc) as place from counts
