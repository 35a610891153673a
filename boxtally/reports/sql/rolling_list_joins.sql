SELECT segment, business_day + CAST(days_later AS INTEGER) AS business_day,
       count(DISTINCT email) FILTER (days_later < 7) AS joins_7d, count(DISTINCT email) AS joins_30d
FROM (SELECT *, unnest(range(30)) AS days_later FROM $us_list_joins)
GROUP BY 1, 2
