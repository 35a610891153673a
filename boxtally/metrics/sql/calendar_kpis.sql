WITH periods AS $reporting_periods
SELECT * FROM $period_values
