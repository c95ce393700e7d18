"""Writers for CSV and JSON exports, the audit log, and the Parquet tables maintained by jobs."""
