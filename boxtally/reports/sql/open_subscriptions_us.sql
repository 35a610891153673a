WITH spans AS (
    SELECT segment, CAST(started_at - INTERVAL 5 HOUR AS DATE) AS start_day,
           CAST(ended_at - INTERVAL 5 HOUR AS DATE) AS end_day
    FROM $us_recurring_spans
    WHERE segment IS NOT NULL
), calendar AS (
    SELECT segment, CAST(unnest(generate_series(min(start_day), DATE '2024-01-15', INTERVAL 1 DAY)) AS DATE)
           AS business_day
    FROM spans
    GROUP BY segment
)
SELECT segment, business_day, count(*) FILTER (start_day = business_day) AS started,
       count(*) FILTER (end_day = business_day) AS ended,
       count(*) FILTER (start_day <= business_day AND (end_day IS NULL OR end_day > business_day)) AS open_subs
FROM calendar
JOIN spans USING (segment)
GROUP BY ALL
