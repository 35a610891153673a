"""KPI definitions. Each business rule is defined once and shared by refreshes, reports and streaming jobs."""
