-- Warm-run median per variant and its ratio to the experiment's fastest variant.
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
  FROM s),
w AS (SELECT experiment, variant, count(*) AS warm_runs, CAST(quantile_disc(elapsed, 0.5) AS DOUBLE) AS median_sec
      FROM o WHERE rn > 1 GROUP BY 1, 2)
SELECT experiment, variant, warm_runs, median_sec,
       median_sec / nullif(min(median_sec) OVER (PARTITION BY experiment), 0) AS ratio_to_fastest
FROM w
