SELECT DISTINCT ON (subscription_type) subscription_type, priority
FROM shop_lookups
WHERE kind = 'type_priority'
ORDER BY subscription_type, priority NULLS FIRST
