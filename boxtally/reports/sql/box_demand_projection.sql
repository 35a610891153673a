WITH RECURSIVE months AS $paying_months,
rates AS (
    SELECT m.market, m.age, count(later.age) / count(*) AS keep
    FROM months m
    LEFT JOIN months later ON later.market = m.market AND later.subscription_id = m.subscription_id
        AND later.age = m.age + 1
    WHERE m.paid_month < DATE '2024-01-01'
    GROUP BY ALL
), steps(market, months_ahead, age, paying) AS (
    SELECT market, 0, age, CAST(count(*) AS DOUBLE)
    FROM months
    WHERE paid_month = DATE '2024-01-01'
    GROUP BY market, age
    UNION ALL
    SELECT market, months_ahead + 1, age + 1, paying * keep
    FROM steps
    JOIN rates USING (market, age)
    WHERE months_ahead < 12
)
SELECT market, months_ahead, coalesce(sum(paying), 0) AS expected_subs
FROM (SELECT market, CAST(unnest(range(1, 13)) AS INTEGER) AS months_ahead FROM (VALUES ('es'), ('uk')) AS t(market))
LEFT JOIN steps USING (market, months_ahead)
GROUP BY ALL
