SELECT * FROM $calendar_kpis WHERE market = 'fr' AND metric = 'cancels'
