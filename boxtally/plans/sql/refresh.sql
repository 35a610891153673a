-- A tick on an empty table.
SELECT * FROM $kpi_snapshot WHERE period IN ('current', 'today', 'this_month')
