-- Line items whose discount and tax both lie in [0, 0.08]; verdict passes at <= 10% failures.
with checked as (
  select coalesce(l_discount is not null and not isnan(l_discount) and l_discount between 0 and 0.08
              and l_tax is not null and not isnan(l_tax) and l_tax between 0 and 0.08, false) as ok
  from lineitem
), counts as (
  select count(*) as total, count(*) filter (where not ok) as failed from checked
)
select total, failed, cast(0 as bigint) as unknown,
       case when total > 0 and failed <= 0.1 * total then 'pass' else 'fail' end as qt_summary
from counts
