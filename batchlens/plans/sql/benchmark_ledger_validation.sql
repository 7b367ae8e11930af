-- Issue counts of the run ledger, always five rows.
WITH g AS (SELECT *, count(*) AS copies FROM run_ledger GROUP BY ALL),
f AS (
  SELECT copies, coalesce(experiment = 'experiment', false) AS hdr, elapsed_sec IS NULL AS missing,
         (elapsed_sec IS NOT NULL AND NOT regexp_matches(elapsed_sec, '^[+-]?[0-9]+(\.[0-9]+)?$'))
           OR (output_files IS NOT NULL AND NOT regexp_matches(output_files, '^[+-]?[0-9]+(\.[0-9]+)?$')) AS bad_number,
         NOT coalesce(regexp_matches(run_ts_utc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$')
                      AND TRY_CAST(run_ts_utc AS TIMESTAMPTZ) IS NOT NULL, false) AS bad_ts
  FROM g)
SELECT 'header_row' AS issue, coalesce(sum(copies) FILTER (WHERE hdr), 0)::BIGINT AS rows FROM f
UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1) FILTER (WHERE NOT hdr), 0)::BIGINT FROM f
UNION ALL SELECT 'missing_elapsed', coalesce(sum(copies) FILTER (WHERE NOT hdr AND missing), 0)::BIGINT FROM f
UNION ALL SELECT 'bad_number', coalesce(sum(copies) FILTER (WHERE NOT hdr AND bad_number), 0)::BIGINT FROM f
UNION ALL SELECT 'bad_timestamp', coalesce(sum(copies) FILTER (WHERE NOT hdr AND bad_ts), 0)::BIGINT FROM f
