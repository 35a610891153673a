"""Column expressions shared by the metrics: business time, periods, text matching and ratios."""
