-- Each rule's earliest valid stored window, else 20200101 to 99991231.
with windows as (
  select rule_id, start_date, end_date,
         case when case when coalesce(regexp_full_match(replace(replace(start_date, '-', ''), '/', ''), '[0-9]{8}') and strftime(try_strptime(replace(replace(start_date, '-', ''), '/', ''), '%Y%m%d'), '%Y%m%d') = replace(replace(start_date, '-', ''), '/', ''), false) then 'day' when coalesce(regexp_full_match(replace(replace(start_date, '-', ''), '/', ''), '[0-9]{10}') and coalesce(regexp_full_match(substr(replace(replace(start_date, '-', ''), '/', ''), 1, 8), '[0-9]{8}') and strftime(try_strptime(substr(replace(replace(start_date, '-', ''), '/', ''), 1, 8), '%Y%m%d'), '%Y%m%d') = substr(replace(replace(start_date, '-', ''), '/', ''), 1, 8), false) and try_cast(substr(replace(replace(start_date, '-', ''), '/', ''), 9, 2) as integer) <= 23, false) then 'hour' end is not null then replace(replace(start_date, '-', ''), '/', '') end as start_key,
         case when case when coalesce(regexp_full_match(replace(replace(end_date, '-', ''), '/', ''), '[0-9]{8}') and strftime(try_strptime(replace(replace(end_date, '-', ''), '/', ''), '%Y%m%d'), '%Y%m%d') = replace(replace(end_date, '-', ''), '/', ''), false) then 'day' when coalesce(regexp_full_match(replace(replace(end_date, '-', ''), '/', ''), '[0-9]{10}') and coalesce(regexp_full_match(substr(replace(replace(end_date, '-', ''), '/', ''), 1, 8), '[0-9]{8}') and strftime(try_strptime(substr(replace(replace(end_date, '-', ''), '/', ''), 1, 8), '%Y%m%d'), '%Y%m%d') = substr(replace(replace(end_date, '-', ''), '/', ''), 1, 8), false) and try_cast(substr(replace(replace(end_date, '-', ''), '/', ''), 9, 2) as integer) <= 23, false) then 'hour' end is not null then replace(replace(end_date, '-', ''), '/', '') end as end_key
  from rule_periods
), checked_windows as (
  select *,
         case when case when coalesce(regexp_full_match(start_key, '[0-9]{8}') and strftime(try_strptime(start_key, '%Y%m%d'), '%Y%m%d') = start_key, false) then 'day' when coalesce(regexp_full_match(start_key, '[0-9]{10}') and coalesce(regexp_full_match(substr(start_key, 1, 8), '[0-9]{8}') and strftime(try_strptime(substr(start_key, 1, 8), '%Y%m%d'), '%Y%m%d') = substr(start_key, 1, 8), false) and try_cast(substr(start_key, 9, 2) as integer) <= 23, false) then 'hour' end = case when coalesce(regexp_full_match(end_key, '[0-9]{8}') and strftime(try_strptime(end_key, '%Y%m%d'), '%Y%m%d') = end_key, false) then 'day' when coalesce(regexp_full_match(end_key, '[0-9]{10}') and coalesce(regexp_full_match(substr(end_key, 1, 8), '[0-9]{8}') and strftime(try_strptime(substr(end_key, 1, 8), '%Y%m%d'), '%Y%m%d') = substr(end_key, 1, 8), false) and try_cast(substr(end_key, 9, 2) as integer) <= 23, false) then 'hour' end then case when coalesce(regexp_full_match(start_key, '[0-9]{8}') and strftime(try_strptime(start_key, '%Y%m%d'), '%Y%m%d') = start_key, false) then 'day' when coalesce(regexp_full_match(start_key, '[0-9]{10}') and coalesce(regexp_full_match(substr(start_key, 1, 8), '[0-9]{8}') and strftime(try_strptime(substr(start_key, 1, 8), '%Y%m%d'), '%Y%m%d') = substr(start_key, 1, 8), false) and try_cast(substr(start_key, 9, 2) as integer) <= 23, false) then 'hour' end end as granularity
  from windows
), windows_checked as (
  select *,
         case when start_date is null or end_date is null then 'null_bound'
              when start_key is null or end_key is null then 'bad_format'
              when granularity is null then 'mixed_granularity'
              when start_key > end_key then 'reversed' end as problem
  from checked_windows
), ranked as (
  select rule_id, start_key, end_key,
         row_number() over (partition by rule_id order by start_key, end_key) as pick
  from windows_checked where problem is null
)
select r.rule_id, coalesce(k.start_key, '20200101') as start_date, coalesce(k.end_key, '99991231') as end_date,
       k.start_key is null as defaulted
from rule_sets r left join ranked k on r.rule_id = k.rule_id and k.pick = 1
