-- Rows up to each run's first marker (by seq); runs without one stay whole.
WITH b AS (SELECT cohort, run_id, arg_min(t_s, seq) AS bt FROM trial_samples WHERE is_stop GROUP BY 1, 2)
SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
       CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
       CASE WHEN isnan(feed_mm_s) THEN NULL ELSE feed_mm_s END AS feed_mm_s,
       CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
       CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c, is_stop
FROM trial_samples LEFT JOIN b USING (cohort, run_id)
WHERE bt IS NULL OR t_s <= bt
