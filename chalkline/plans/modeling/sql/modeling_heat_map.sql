SELECT * EXCLUDE (rule_set, ready) FROM modeling_heat_maps_by_rules WHERE rule_set = 'standard'
