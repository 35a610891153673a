SELECT segment, CAST(date_trunc('month', joined_at - INTERVAL 5 HOUR) AS DATE) AS month_start, count(*) AS joiners,
       count(*) FILTER (o.converted) AS converted, avg(CAST(o.converted AS INTEGER)) AS conversion
FROM $joiner_outcomes o
GROUP BY ALL
