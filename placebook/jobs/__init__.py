"""End-to-end ETL jobs. The caller supplies all input and output paths."""
