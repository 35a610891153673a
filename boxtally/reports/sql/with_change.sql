-- Adds percentage and arrow to compared(..., value, previous_value), which the surrounding statement supplies.
SELECT *,
       CAST(abs(floor((value - previous_value) / nullif(previous_value, 0) * 100 + 0.5)) AS BIGINT) AS change_pct,
       CASE WHEN previous_value = 0 THEN NULL WHEN value > previous_value THEN 'up' ELSE 'down' END AS direction
FROM compared
