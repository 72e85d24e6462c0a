-- Force curves of labelled runs by material, cut at the first marker.
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(feed_mm_s) THEN NULL ELSE feed_mm_s END AS feed_mm_s,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
         CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c, is_stop
  FROM trial_samples
), b AS (SELECT cohort, run_id, arg_min(t_s, seq) AS bt FROM s WHERE is_stop GROUP BY 1, 2),
l AS (SELECT DISTINCT cohort, run_id, material FROM run_materials)
SELECT material, cohort, run_id, seq, t_s, force_n
FROM s LEFT JOIN b USING (cohort, run_id) JOIN l USING (cohort, run_id)
WHERE force_n IS NOT NULL AND (bt IS NULL OR t_s <= bt)
