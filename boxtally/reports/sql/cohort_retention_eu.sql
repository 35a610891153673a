WITH counts AS (SELECT market, cohort_month, age, count(*) AS paying FROM $paying_months GROUP BY ALL)
SELECT later.*, at_first.paying AS cohort_size, later.paying / at_first.paying AS retention
FROM counts later
JOIN counts at_first USING (market, cohort_month)
WHERE at_first.age = 0
