SELECT * FROM $eu_recurring_balances WHERE coalesce(net, 0) >= 0
