-- Force curves of labelled runs by material, whole runs.
WITH l AS (SELECT DISTINCT cohort, run_id, material FROM run_materials)
SELECT material, cohort, run_id, seq, t_s, force_n
FROM trial_samples JOIN l USING (cohort, run_id)
WHERE force_n IS NOT NULL AND NOT isnan(force_n)
