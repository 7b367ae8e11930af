"""Readers and writers: trip deliveries, zone lookup, generic Parquet tables, event logs, run ledger, file listings."""
