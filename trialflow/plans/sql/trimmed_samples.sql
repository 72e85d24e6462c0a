-- Rows up to each run's common temperature horizon (NaN as null).
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(feed_mm_s) THEN NULL ELSE feed_mm_s END AS feed_mm_s,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
         CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c, is_stop
  FROM trial_samples
), h AS (
  SELECT cohort, run_id,
         arg_max(t_s, seq) FILTER (WHERE temp_ch1_c IS NOT NULL) AS l1,
         arg_max(t_s, seq) FILTER (WHERE temp_ch2_c IS NOT NULL) AS l2
  FROM s GROUP BY 1, 2
)
SELECT s.* FROM s JOIN h USING (cohort, run_id)
WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND t_s <= least(l1, l2)
