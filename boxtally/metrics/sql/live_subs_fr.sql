SELECT 'fr' AS market, 'women' AS segment, 'live_subs' AS metric, 'current' AS period, count(*) AS value
FROM $live_roster_fr
