SELECT market, segment, metric, "current" AS current_value, today, yesterday, this_month, last_month
FROM $kpi_values
PIVOT (max(value) FOR period IN ('current', 'today', 'yesterday', 'this_month', 'last_month'))
