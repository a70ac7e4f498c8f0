-- Items of the rule named exactly 'trade_daily_audit' with their stored JSON.
select e.rule_item_id, e.method_text from rule_entries e
where e.rule_id in (select rule_id from rule_sets where rule_name = 'trade_daily_audit')
