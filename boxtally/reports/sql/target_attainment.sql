SELECT market, segment, metric, period, value, CAST(target AS BIGINT) AS target,
       CASE WHEN value > target THEN 1 ELSE value / target END AS attainment
FROM $kpi_values
LEFT JOIN (VALUES
    ('us', 'women', 'live_subs', 295000),
    ('us', 'men', 'live_subs', 18200),
    ('es', 'women', 'live_subs', 10000),
    ('uk', 'women', 'live_subs', 2300),
    ('fr', 'women', 'live_subs', 26000),
    ('es', 'women', 'orders', 245),
    ('uk', 'women', 'orders', 55)
) AS targets(market, segment, metric, target) USING (market, segment, metric)
WHERE metric = 'live_subs' OR (metric = 'orders' AND period = 'this_month')
