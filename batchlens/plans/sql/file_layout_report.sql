-- Parquet data files below every folder prefix of the lake listing.
WITH f AS (SELECT string_split(path, '/') AS parts, length FROM storage_files WHERE ends_with(path, '.parquet')),
p AS (SELECT array_to_string(parts[1:i], '/') AS folder, length
      FROM (SELECT parts, length, unnest(generate_series(1, len(parts) - 1)) AS i FROM f))
SELECT folder, count(*) AS data_files, sum(length)::BIGINT AS total_bytes, min(length) AS min_bytes,
       avg(length) AS avg_bytes, max(length) AS max_bytes, count(*) FILTER (WHERE length < 1048576) AS small_files
FROM p WHERE length(folder) > 5 GROUP BY folder
