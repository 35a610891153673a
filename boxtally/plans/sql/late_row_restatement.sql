WITH finals AS $daily_kpi_backfill,
periods(period, starts, ends, loaded_before) AS (
    SELECT CAST(midnight AS DATE), midnight, midnight + INTERVAL 1 DAY, midnight + INTERVAL '1 day 1 minute'
    FROM $source_days
)
SELECT market, segment, metric, business_day, closed.value AS closed_value, coalesce(finals.value, 0) AS final_value
FROM (SELECT *, period AS business_day FROM $period_values) closed
LEFT JOIN finals USING (market, segment, metric, business_day)
WHERE closed_value != final_value
