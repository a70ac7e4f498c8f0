-- Outliers beyond 1.5 IQR of exact lower quartiles (smallest v with at least p of values <= v).
with vals as (
  select amount as v, row_number() over (order by amount) as rn, count(*) over () as n
  from trade_flow where amount is not null and not isnan(amount)
), q as (
  select max(v) filter (where rn = greatest(ceil(0.25 * n), 1)) as q1,
         max(v) filter (where rn = greatest(ceil(0.75 * n), 1)) as q3
  from vals
), labelled as (
  select t.trade_id, t.amount,
         case when t.amount is null then null
              when isnan(t.amount) then 'inlier'
              when t.amount < q.q1 - 1.5 * (q.q3 - q.q1) or t.amount > q.q3 + 1.5 * (q.q3 - q.q1) then 'outlier'
              else 'inlier' end as result
  from trade_flow t, q
)
select trade_id, amount, result,
       case when result = 'outlier' then 'value lies more than 1.5 interquartile ranges beyond a quartile' else '' end as basis
from labelled
