SELECT * EXCLUDE (rule_set) FROM modeling_gap_closure_by_rules WHERE rule_set = 'standard'
