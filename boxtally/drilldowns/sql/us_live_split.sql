SELECT segment, count(*) FILTER (subscription_type = 4) AS live_gift,
       count(*) FILTER (subscription_type != 4) AS live_self
FROM (VALUES ('women'), ('men')) AS t(segment)
LEFT JOIN $us_live_subscriptions USING (segment)
GROUP BY ALL
