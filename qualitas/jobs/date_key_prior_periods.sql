-- Distinct day and hour keys of the feed, each with the key one calendar period earlier.
with keys as (
  select hr as key from trade_flow
  union select replace(replace(dt, '-', ''), '/', '') from trade_flow
)
select key,
       case when length(key) = 8 then strftime(try_strptime(key, '%Y%m%d') - interval 1 day, '%Y%m%d')
            when length(key) = 10 then strftime(try_strptime(key, '%Y%m%d%H') - interval 1 hour, '%Y%m%d%H')
       end as prior
from keys where key is not null
