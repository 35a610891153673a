-- The four calendar periods of the default reporting time, in business time.
SELECT *, TIMESTAMP 'infinity' AS loaded_before
FROM (VALUES
    ('today', TIMESTAMP '2024-01-15', TIMESTAMP '2024-01-16'),
    ('yesterday', TIMESTAMP '2024-01-14', TIMESTAMP '2024-01-15'),
    ('this_month', TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01'),
    ('last_month', TIMESTAMP '2023-12-01', TIMESTAMP '2024-01-01')
) AS t(period, starts, ends)
