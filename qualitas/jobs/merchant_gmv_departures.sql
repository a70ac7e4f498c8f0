-- Each merchant's latest report per day against the lower median of its own earlier days.
with reports as (
  select merchant_id, dt, gmv from merchant_daily
  qualify row_number() over (partition by merchant_id, dt order by report_time desc) = 1
), earlier as (
  select r.merchant_id, r.dt, r.gmv,
         list_sort(list(e.gmv) filter (where e.gmv is not null and not isnan(e.gmv))) as past
  from reports r left join reports e on e.merchant_id = r.merchant_id and e.dt < r.dt
  group by r.merchant_id, r.dt, r.gmv
), usual as (
  select merchant_id, dt, gmv, past[(len(past) + 1) // 2] as usual_gmv from earlier
)
select merchant_id, dt, gmv, usual_gmv,
       case when usual_gmv is null then null
            when gmv is not null and not isnan(gmv) and gmv >= usual_gmv * 0.5 and gmv <= usual_gmv * 1.5 then 'in_range'
            else 'out_of_range' end as result
from usual
