-- The 23 series that are counted per period.
SELECT market, segment, unnest(metrics) AS metric
FROM (VALUES
    ('us', 'women', ['new_self', 'new_gift', 'orders', 'cancels', 'list_joins']),
    ('us', 'men', ['new_self', 'new_gift', 'orders', 'cancels', 'list_joins']),
    ('us', 'mixed', ['orders']),
    ('es', 'women', ['new_self', 'new_gift', 'orders', 'cancels']),
    ('uk', 'women', ['new_self', 'new_gift', 'orders', 'cancels']),
    ('fr', 'women', ['new_self', 'new_gift', 'orders', 'cancels'])
) AS t(market, segment, metrics)
