-- Every stored item's JSON fields exactly as written; NULL unless the text is a JSON object.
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
                   or (scene <> 'scene1' and not (coalesce(regexp_matches(lower_limit, '^\s*(y\s*(>=|<=)\s*)?[\w\s.+\-*/(),%]*\bx\b[\w\s.+\-*/(),%]*$'), false) and coalesce(regexp_matches(upper_limit, '^\s*(y\s*(>=|<=)\s*)?[\w\s.+\-*/(),%]*\bx\b[\w\s.+\-*/(),%]*$'), false)))) then 'bad_limits'
              when ((qt_method = 'rangeCheck' and scene = 'scene2') or qt_method = 'compareCheck')
                   and not coalesce(regexp_matches(qt_object, '^[A-Za-z_][A-Za-z0-9_]* [A-Za-z_][A-Za-z0-9_]*$'), false) then 'bad_object'
              when qt_method = 'compareCheck' and qt_content2 is null then 'bad_object'
              when d.rule_id not in (select rule_id from rule_sets where rule_id is not null) then 'orphan'
         end as problem
  from decoded d
)
select rule_item_id, rule_id, qt_category, qt_method, scene, qt_content, qt_object, lower_limit, upper_limit, qt_content2 from decoded
