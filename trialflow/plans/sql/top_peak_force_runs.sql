-- Per material, the five labelled runs with the highest peak force.
WITH p AS (SELECT cohort, run_id, max(CASE WHEN isnan(force_n) THEN NULL ELSE force_n END) AS peak_force
           FROM trial_samples GROUP BY 1, 2),
     l AS (SELECT DISTINCT cohort, run_id, material FROM run_materials),
     r AS (SELECT material, cohort, run_id, peak_force,
                  row_number() OVER (PARTITION BY material ORDER BY peak_force DESC, cohort, run_id) AS rank
           FROM p JOIN l USING (cohort, run_id) WHERE peak_force IS NOT NULL)
SELECT material, rank::INTEGER AS rank, cohort, run_id, peak_force FROM r WHERE rank <= 5
