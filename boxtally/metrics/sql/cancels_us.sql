SELECT * FROM $calendar_kpis WHERE market = 'us' AND metric = 'cancels'
