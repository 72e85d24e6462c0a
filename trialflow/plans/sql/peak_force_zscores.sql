-- Run peak force as a standard score within its cohort.
WITH p AS (SELECT cohort, run_id, max(CASE WHEN isnan(force_n) THEN NULL ELSE force_n END) AS peak_force
           FROM trial_samples GROUP BY 1, 2),
     q AS (SELECT * FROM p WHERE peak_force IS NOT NULL),
     c AS (SELECT cohort, count(*) AS n, avg(peak_force) AS cohort_mean, stddev_pop(peak_force) AS sd FROM q GROUP BY 1)
SELECT cohort, run_id, peak_force, cohort_mean,
       CASE WHEN n >= 2 AND sd > 0 THEN (peak_force - cohort_mean) / sd END AS z
FROM q JOIN c USING (cohort)
