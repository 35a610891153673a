WITH kpis AS $calendar_kpis,
compared AS (
    SELECT market, segment, metric, later.period, later.value, earlier.value AS previous_value
    FROM kpis later
    JOIN kpis earlier USING (market, segment, metric)
    WHERE (later.period, earlier.period) IN (('today', 'yesterday'), ('this_month', 'last_month'))
)
SELECT * FROM $with_change
