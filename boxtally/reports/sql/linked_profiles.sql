WITH RECURSIVE contacts AS (
    SELECT id, 'customer ' || customer_id AS contact FROM us_profiles
    UNION ALL
    SELECT id, 'email ' || lower(email) FROM us_profiles WHERE email != ''
), ties AS (
    SELECT id, min(id) OVER (PARTITION BY contact) AS hub FROM contacts WHERE contact IS NOT NULL
), links(here, there) AS (
    SELECT id, hub FROM ties UNION SELECT hub, id FROM ties
), reachable(profile_id, here) AS (
    SELECT id, id FROM us_profiles
    UNION
    SELECT profile_id, there FROM reachable JOIN links USING (here)
)
SELECT profile_id, min(here) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
