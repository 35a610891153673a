"""Source schemas and readers for Parquet extracts, databases, text dumps and change batches."""
