WITH live AS $cohort_union
SELECT 'term' AS grain, market, term, count(*) AS live_subs FROM live GROUP BY market, term
UNION ALL
SELECT 'market', market, NULL, count(term)
FROM (VALUES ('es'), ('uk'), ('fr')) AS t(market)
LEFT JOIN live USING (market)
GROUP BY market
UNION ALL
SELECT 'total', 'all', NULL, count(*) FROM live
