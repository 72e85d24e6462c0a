-- Existing runs with each distinct material and their row counts.
WITH runs AS (SELECT cohort, run_id, count(*) AS n_rows FROM trial_samples GROUP BY 1, 2),
     l AS (SELECT DISTINCT cohort, run_id, material FROM run_materials)
SELECT cohort, run_id, material, n_rows FROM runs JOIN l USING (cohort, run_id)
