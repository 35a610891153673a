WITH periods(period, starts, ends, loaded_before) AS (
    SELECT CAST(tick AS INTEGER), TIMESTAMP '2024-01-15', TIMESTAMP '2024-01-15' + to_minutes(tick),
           TIMESTAMP 'infinity'
    FROM generate_series(5, 1440, 5) AS t(tick)
)
SELECT market, segment, metric, period AS tick_minute, value FROM $period_values
