WITH periods(period, starts, ends, loaded_before) AS (
    SELECT DISTINCT CAST(monday AS DATE), monday, monday + INTERVAL 7 DAY, TIMESTAMP 'infinity'
    FROM (SELECT date_trunc('week', midnight) AS monday FROM $source_days)
), weeks AS $period_values,
compared AS (
    SELECT market, segment, metric, period AS week_start,
           coalesce(later.value, 0) AS value, coalesce(earlier.value, 0) AS previous_value
    FROM weeks later
    FULL JOIN (SELECT * REPLACE (period + 7 AS period) FROM weeks) earlier USING (market, segment, metric, period)
)
SELECT * FROM $with_change WHERE value > 0 OR previous_value > 0
