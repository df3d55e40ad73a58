"""Table readers (Parquet with declared schemas, CSV with missing-value tokens) and sinks."""
