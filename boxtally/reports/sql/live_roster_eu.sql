SELECT * EXCLUDE (is_suspended) FROM $eu_box_cohorts WHERE NOT is_suspended
