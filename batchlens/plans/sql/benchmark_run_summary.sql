-- Per experiment, variant and UTC day: the first run apart from the warm repeats.
WITH v AS (
  SELECT DISTINCT * FROM run_ledger
  WHERE experiment <> 'experiment' AND regexp_matches(elapsed_sec, '^[+-]?[0-9]+(\.[0-9]+)?$')),
r AS (
  SELECT experiment, variant, TRY_CAST(run_ts_utc AS TIMESTAMPTZ) AS ts, CAST(elapsed_sec AS DOUBLE) AS elapsed,
         CASE WHEN regexp_matches(output_files, '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN CAST(trunc(CAST(output_files AS DOUBLE)) AS BIGINT) END AS files, output_files, notes
  FROM v),
s AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS run_date FROM r),
o AS (
  SELECT *, row_number() OVER (PARTITION BY experiment, variant, run_date ORDER BY ts, elapsed, output_files NULLS FIRST, notes NULLS FIRST) AS rn,
            row_number() OVER (PARTITION BY experiment, variant, run_date ORDER BY ts DESC, elapsed DESC, output_files DESC NULLS LAST, notes DESC NULLS LAST) AS rn_last
  FROM s)
SELECT experiment, variant, run_date, count(*) AS runs,
       max(elapsed) FILTER (WHERE rn = 1) AS first_run_sec,
       count(*) FILTER (WHERE rn > 1) AS later_runs,
       CAST(quantile_disc(elapsed, 0.5) FILTER (WHERE rn > 1) AS DOUBLE) AS later_median_sec,
       min(elapsed) FILTER (WHERE rn > 1) AS later_min_sec,
       max(elapsed) FILTER (WHERE rn > 1) AS later_max_sec,
       max(files) FILTER (WHERE rn_last = 1) AS last_output_files
FROM o GROUP BY 1, 2, 3
