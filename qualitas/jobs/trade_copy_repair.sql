-- Changes that make the warehouse copy hold each trade's latest version.
with wanted as (
  select trade_id, merchant_id, case when isnan(amount) then null else amount end as amount, status,
         replace(replace(dt, '-', ''), '/', '') as dt
  from trade_flow qualify row_number() over (partition by trade_id order by load_time desc) = 1
), compared as (
  select coalesce(w.trade_id, m.trade_id) as trade_id,
         case when m.trade_id is null then 'insert'
              when w.trade_id is null then 'delete'
              when w.merchant_id is distinct from m.merchant_id or w.amount is distinct from m.amount
                or w.status is distinct from m.status or w.dt is distinct from m.dt then 'update' end as action,
         w.merchant_id, w.amount, w.status, w.dt
  from wanted w full join trade_mirror m on w.trade_id = m.trade_id
)
select * from compared where action is not null
