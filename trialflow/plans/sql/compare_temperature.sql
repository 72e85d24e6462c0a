-- Specimen temperature curves of labelled runs by material, whole runs.
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(feed_mm_s) THEN NULL ELSE feed_mm_s END AS feed_mm_s,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
         CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c, is_stop
  FROM trial_samples
), l AS (SELECT DISTINCT cohort, run_id, material FROM run_materials)
SELECT material, cohort, run_id, seq, t_s, temp_ch1_c FROM s JOIN l USING (cohort, run_id) WHERE temp_ch1_c IS NOT NULL
