-- Runs without a label, labels without a run, runs with conflicting labels.
WITH runs AS (
  SELECT DISTINCT cohort, run_id FROM trial_samples
  UNION
  SELECT regexp_extract(path, '^/lab/trials/([^/]+)/([^/]+)\.csv$', 1), regexp_extract(path, '^/lab/trials/([^/]+)/([^/]+)\.csv$', 2)
  FROM trial_files WHERE length > 0 AND regexp_matches(path, '^/lab/trials/[^/]+/[^/]+\.csv$')
), l AS (SELECT cohort, run_id, count(DISTINCT material) AS n FROM run_materials GROUP BY 1, 2)
SELECT cohort, run_id, 'no_label' AS problem, 0::BIGINT AS n_materials FROM runs ANTI JOIN l USING (cohort, run_id)
UNION ALL
SELECT cohort, run_id, 'no_run', n FROM l ANTI JOIN runs USING (cohort, run_id)
UNION ALL
SELECT cohort, run_id, 'conflict', n FROM l SEMI JOIN runs USING (cohort, run_id) WHERE n >= 2
