SELECT * FROM $calendar_kpis WHERE market IN ('es', 'uk') AND metric = 'cancels'
