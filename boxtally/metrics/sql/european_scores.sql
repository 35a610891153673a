-- Scored actions. The subject is the billing profile in Spain and the UK, and the order in France.
SELECT market, profile_id AS subject_id, IF(lower(action_name) = 'suspend', -1, 1) AS score, created_at, loaded_at
FROM subscription_actions
WHERE market IN ('es', 'uk') AND lower(action_name) IN ('suspend', 'reactivate')
UNION ALL
SELECT a.market, l.order_id, a.action_value, a.created_at, a.loaded_at
FROM subscription_actions a
JOIN fr_lines l ON l.id = a.order_detail_id
WHERE a.market = 'fr' AND a.action_value IS NOT NULL
