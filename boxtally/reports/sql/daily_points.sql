WITH daily AS $daily_kpi_backfill,
calendar AS (
    SELECT market, segment, metric,
           CAST(unnest(generate_series(min(business_day), DATE '2024-01-15', INTERVAL 1 DAY)) AS DATE) AS business_day
    FROM daily
    GROUP BY market, segment, metric
)
SELECT calendar.*, coalesce(value, 0) AS value
FROM calendar
LEFT JOIN daily USING (market, segment, metric, business_day)
