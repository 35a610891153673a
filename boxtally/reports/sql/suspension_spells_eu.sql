WITH steps AS (
    SELECT market, subject_id AS profile_id, created_at, sum(score) AS step,
           sum(sum(score)) OVER (PARTITION BY market, subject_id ORDER BY created_at) AS balance
    FROM $european_scores
    WHERE market != 'fr' AND subject_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY market, subject_id, created_at
)
SELECT market, profile_id, created_at AS started_at,
       min(created_at) FILTER (balance >= 0) OVER (PARTITION BY market, profile_id ORDER BY created_at DESC) AS ended_at
FROM steps
QUALIFY balance < 0 AND balance - step >= 0
