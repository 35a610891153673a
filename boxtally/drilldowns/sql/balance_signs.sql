SELECT market, net < 0 AS is_suspended, count(*) AS subjects FROM $net_action GROUP BY ALL
