SELECT * EXCLUDE (rule_set) FROM modeling_support_by_rules WHERE rule_set = 'standard'
