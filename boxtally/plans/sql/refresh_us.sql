SELECT * FROM $kpi_snapshot WHERE market = 'us'
