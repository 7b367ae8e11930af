"""End-to-end jobs.  Each reads the tables of one data folder and returns one result DataFrame.

A data folder holds one Parquet table per name (``trip_records.parquet``, ``zone_lookup.parquet``,
``spark_event_log.parquet``, ``storage_files.parquet``, ``run_ledger.parquet``).  Jobs that publish
write below a fresh folder of the session's shared work root (see ``batchlens.workspace``) and
return the published table read back, so the result's lineage starts at the written files.
"""
