SELECT * EXCLUDE (cohort) FROM $live_roster_fr WHERE cohort = 'fixed_in_progress'
