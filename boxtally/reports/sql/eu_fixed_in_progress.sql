SELECT * EXCLUDE (cohort) FROM $live_roster_eu WHERE cohort = 'fixed_in_progress'
