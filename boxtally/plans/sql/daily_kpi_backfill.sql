WITH periods(period, starts, ends, loaded_before) AS (
    SELECT CAST(midnight AS DATE), midnight, midnight + INTERVAL 1 DAY, TIMESTAMP 'infinity' FROM $source_days
)
SELECT market, segment, metric, period AS business_day, value FROM $period_values WHERE value > 0
