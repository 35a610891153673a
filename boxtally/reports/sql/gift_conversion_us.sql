WITH dated AS (
    FROM $us_owned_subscriptions WHERE segment IS NOT NULL AND created_at IS NOT NULL
), outcomes AS (
    SELECT gift.profile_id, gift.segment, gift.created_at,
           min(other.created_at) FILTER (other.subscription_type = 3 AND other.created_at > gift.created_at)
               AS converted_at
    FROM (FROM dated QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY created_at, id) = 1) gift
    JOIN dated other USING (profile_id)
    WHERE gift.subscription_type = 4
    GROUP BY ALL
)
SELECT segment, CAST(date_trunc('month', created_at - INTERVAL 5 HOUR) AS DATE) AS month_start,
       count(*) AS profiles, count(converted_at) AS converted,
       avg(date_sub('day', created_at, converted_at)) AS mean_days
FROM outcomes
GROUP BY ALL
