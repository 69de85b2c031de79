"""ETL jobs that read stored inputs and write tables and summaries."""
