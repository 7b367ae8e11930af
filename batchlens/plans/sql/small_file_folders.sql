-- Folders directly holding two or more small data files, where compaction to 128 MiB files removes files.
WITH d AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, count(*) AS data_files,
         count(*) FILTER (WHERE length < 1048576) AS small_files, sum(length)::BIGINT AS total_bytes
  FROM storage_files WHERE ends_with(path, '.parquet') GROUP BY 1),
c AS (SELECT *, greatest(1, ceil(total_bytes / 134217728))::BIGINT AS files_after_compaction FROM d)
SELECT folder, data_files, small_files, total_bytes, files_after_compaction, data_files - files_after_compaction AS removable_files
FROM c WHERE small_files >= 2 AND data_files - files_after_compaction > 0
