"""Shop reports. Each takes a SparkSession and the extracts directory, and returns a DataFrame."""
