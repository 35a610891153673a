SELECT market, segment, metric, CAST(epoch(business_day) AS BIGINT) AS x, points.value AS y, today.value AS headline
FROM $daily_points points
JOIN $calendar_kpis today USING (market, segment, metric)
WHERE today.period = 'today'
