WITH days AS (
    SELECT market, segment, metric, CAST(date_trunc('month', business_day) AS DATE) AS period, sum(value) AS total
    FROM $daily_kpi_backfill
    GROUP BY ALL
), periods(period, starts, ends, loaded_before) AS (
    SELECT CAST(midnight AS DATE), midnight, midnight + INTERVAL 1 MONTH, TIMESTAMP 'infinity'
    FROM $source_days
    WHERE day(midnight) = 1
)
SELECT market, segment, metric, period AS month_start, value, CAST(coalesce(total, 0) AS BIGINT) AS sum_of_days
FROM $period_values
LEFT JOIN days USING (market, segment, metric, period)
WHERE value > 0 OR total > 0
