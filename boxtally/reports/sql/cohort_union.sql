SELECT market, subscription_id, duration AS term, cohort, boxes FROM $live_roster_eu
UNION
SELECT 'fr', line_id, quantity, cohort, boxes FROM $live_roster_fr
