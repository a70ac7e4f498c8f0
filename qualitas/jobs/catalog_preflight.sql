-- Per rule: may a run start (valid items, usable window, placeholders), else the first problem.
with raw_items as (
  select rule_item_id, rule_id, method_text, coalesce(json_valid(method_text), false) and json_type(case when json_valid(method_text) then method_text end) = 'OBJECT' as is_object from rule_entries
), decoded as (
  select rule_item_id, rule_id, method_text, is_object,
         case when is_object then json_extract_string(method_text, '$.qtCategory') end as qt_category,
         case when is_object then json_extract_string(method_text, '$.qtMethod') end as qt_method,
         case when is_object then json_extract_string(method_text, '$.scene') end as scene,
         case when is_object then json_extract_string(method_text, '$.qtContent') end as qt_content,
         case when is_object then json_extract_string(method_text, '$.qtObject') end as qt_object,
         case when is_object then json_extract_string(method_text, '$.lowerLimit') end as lower_limit,
         case when is_object then json_extract_string(method_text, '$.upperLimit') end as upper_limit,
         case when is_object then json_extract_string(method_text, '$.qtContent2') end as qt_content2
  from raw_items
), items_checked as (
  select d.*,
         case when method_text is null then 'no_text'
              when not is_object then 'bad_json'
              when qt_category is null or qt_method is null or scene is null or qt_content is null or qt_object is null then 'missing_field'
              when not coalesce((qt_category = 'BasicKind' and qt_method = 'rangeCheck' and scene = 'scene1') or (qt_category = 'BasicKind' and qt_method = 'rangeCheck' and scene = 'scene2') or (qt_category = 'BasicKind' and qt_method = 'rangeCheck' and scene = 'wave') or (qt_category = 'BasicKind' and qt_method = 'nullCheck' and scene = 'scene1') or (qt_category = 'BasicKind' and qt_method = 'outliersCheck' and scene = 'scene1') or (qt_category = 'BasicKind' and qt_method = 'duplicateDataCheck' and scene = 'scene1') or (qt_category = 'BasicKind' and qt_method = 'duplicateDataCheck' and scene = 'scene2') or (qt_category = 'BasicKind' and qt_method = 'deletionDateCheck' and scene = 'scene1') or (qt_category = 'DataKind' and qt_method = 'compareCheck' and scene = 'scene1'), false) then 'unknown_route'
              when qt_method = 'rangeCheck' and (lower_limit is null or upper_limit is null
                   or (scene = 'scene1' and not ((try_cast(lower_limit as double) is not null) and (try_cast(upper_limit as double) is not null)))
                   or (scene <> 'scene1' and not (coalesce(regexp_matches(lower_limit, '^\s*(y\s*(>=|<=)\s*)?[+-]?\s*(x|\d+(\.\d*)?([eE][+-]?\d+)?|[A-Za-z_]\w*\s*\([^()]*\)|\([^()]*\))(\s*[-+*/%]\s*[+-]?\s*(x|\d+(\.\d*)?([eE][+-]?\d+)?|[A-Za-z_]\w*\s*\([^()]*\)|\([^()]*\)))*\s*$') and regexp_matches(lower_limit, '\bx\b'), false) and coalesce(regexp_matches(upper_limit, '^\s*(y\s*(>=|<=)\s*)?[+-]?\s*(x|\d+(\.\d*)?([eE][+-]?\d+)?|[A-Za-z_]\w*\s*\([^()]*\)|\([^()]*\))(\s*[-+*/%]\s*[+-]?\s*(x|\d+(\.\d*)?([eE][+-]?\d+)?|[A-Za-z_]\w*\s*\([^()]*\)|\([^()]*\)))*\s*$') and regexp_matches(upper_limit, '\bx\b'), false)))) then 'bad_limits'
              when ((qt_method = 'rangeCheck' and scene = 'scene2') or qt_method = 'compareCheck')
                   and not coalesce(regexp_matches(qt_object, '^[A-Za-z_][A-Za-z0-9_]* [A-Za-z_][A-Za-z0-9_]*$'), false) then 'bad_object'
              when qt_method = 'compareCheck' and qt_content2 is null then 'bad_object'
              when d.rule_id not in (select rule_id from rule_sets where rule_id is not null) then 'orphan'
         end as problem
  from decoded d
), windows as (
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
), per_rule as (
  select rule_id, count(*) as n_items,
         count(*) filter (where problem is not null) as n_invalid,
         count(*) filter (where qt_method = 'deletionDateCheck') as n_periodic,
         count(*) filter (where qt_method = 'rangeCheck' and scene = 'wave'
                          and not (contains(qt_content, ':startDate') or contains(qt_content, '${startDate}'))) as n_unbound
  from items_checked group by rule_id
), per_window as (
  select rule_id, count(*) as n_windows, count(*) filter (where problem is null) as n_usable
  from windows_checked group by rule_id
), decided as (
  select r.rule_id,
         case when coalesce(p.n_items, 0) = 0 then 'no_items'
              when p.n_invalid > 0 then 'invalid_item'
              when coalesce(w.n_windows, 0) > 0 and coalesce(w.n_usable, 0) = 0 then 'bad_window'
              when p.n_periodic > 0 and coalesce(w.n_usable, 0) = 0 then 'needs_window'
              when p.n_unbound > 0 then 'no_placeholder' end as problem
  from rule_sets r left join per_rule p on r.rule_id = p.rule_id left join per_window w on r.rule_id = w.rule_id
)
select rule_id, problem is null as runnable, problem from decided
