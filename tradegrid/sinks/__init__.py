"""Output sinks: Parquet tables, published reports, the alert outbox and CSV exports."""
