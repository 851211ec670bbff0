SELECT * EXCLUDE (rule_set, ready) FROM modeling_grades_by_rules WHERE rule_set = 'standard'
