SELECT 'us' AS market, segment, 'live_subs' AS metric, 'current' AS period, count(id) AS value
FROM (VALUES ('women'), ('men')) AS t(segment)
LEFT JOIN $us_live_subscriptions USING (segment)
GROUP BY segment
