SELECT *, TIMESTAMP '2024-01-15 12:00:00' AS as_of FROM $kpi_values
