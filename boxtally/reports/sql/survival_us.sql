WITH tenures AS (
    SELECT segment, coalesce(ended_at < TIMESTAMP '2024-01-15 12:00:00', false) AS has_ended,
           CAST(date_sub('day', started_at, IF(has_ended, ended_at, TIMESTAMP '2024-01-15 12:00:00')) AS INTEGER)
               AS tenure
    FROM $us_recurring_spans
    WHERE segment IS NOT NULL AND started_at < TIMESTAMP '2024-01-15 12:00:00'
), steps AS (
    SELECT segment, tenure_days, count(*) FILTER (tenure >= tenure_days) AS at_risk,
           count(*) FILTER (has_ended AND tenure = tenure_days) AS ended
    FROM (SELECT DISTINCT segment, tenure AS tenure_days FROM tenures WHERE has_ended)
    JOIN tenures USING (segment)
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY segment ORDER BY tenure_days) AS survival FROM steps
