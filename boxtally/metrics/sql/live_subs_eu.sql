SELECT market, 'women' AS segment, 'live_subs' AS metric, 'current' AS period, count(subscription_id) AS value
FROM (VALUES ('es'), ('uk')) AS t(market)
LEFT JOIN $live_roster_eu USING (market)
GROUP BY market
