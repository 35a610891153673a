SELECT market, CAST(business_time AS DATE) AS business_day, count(*) AS placed,
       CAST(year(business_time) AS INTEGER) AS business_year, CAST(month(business_time) AS INTEGER) AS business_month
FROM $order_clock
GROUP BY ALL
