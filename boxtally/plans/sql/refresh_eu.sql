SELECT * FROM $kpi_snapshot WHERE market IN ('es', 'uk')
