SELECT market, subject_id, CAST(sum(score) AS BIGINT) AS net, count(*) FILTER (score < 0) AS suspensions,
       count(*) FILTER (score > 0) AS reactivations, max(created_at) AS last_action_at
FROM $european_scores
WHERE subject_id IS NOT NULL
GROUP BY ALL
