-- Profile series of constant-feed runs up to the horizon, with breakthrough and shared ranges.
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(feed_mm_s) THEN NULL ELSE feed_mm_s END AS feed_mm_s,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
         CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c, is_stop
  FROM trial_samples
), runs AS (
  SELECT s.cohort, s.run_id,
         arg_max(t_s, seq) FILTER (WHERE temp_ch1_c IS NOT NULL) AS l1,
         arg_max(t_s, seq) FILTER (WHERE temp_ch2_c IS NOT NULL) AS l2,
         arg_min(t_s, seq) FILTER (WHERE is_stop) AS breakthrough_s
  FROM s JOIN cohorts c USING (cohort) WHERE c.layout = 'A' GROUP BY 1, 2
), t AS (
  SELECT s.*, runs.breakthrough_s FROM s JOIN runs USING (cohort, run_id)
  WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND t_s <= least(l1, l2)
), rng AS (
  SELECT cohort, run_id, min(force_n) AS fmin, least(min(temp_ch1_c), min(temp_ch2_c)) AS tmin,
         greatest(max(force_n), max(temp_ch1_c), max(temp_ch2_c)) AS g
  FROM t GROUP BY 1, 2
), v AS (
  SELECT cohort, run_id, 'force_n' AS channel, seq, t_s, force_n AS value, breakthrough_s FROM t
  UNION ALL SELECT cohort, run_id, 'temp_ch1_c', seq, t_s, temp_ch1_c, breakthrough_s FROM t
  UNION ALL SELECT cohort, run_id, 'temp_ch2_c', seq, t_s, temp_ch2_c, breakthrough_s FROM t
)
SELECT v.cohort, v.run_id, channel, seq, t_s, value, breakthrough_s,
       floor(fmin / 10) * 10 AS force_lo, floor(g / 10) * 10 + 10 AS force_hi,
       CASE WHEN tmin IS NOT NULL THEN greatest(20, floor(tmin / 10) * 10) END AS temp_lo,
       floor(g / 10) * 10 + 10 AS temp_hi
FROM v JOIN rng USING (cohort, run_id) WHERE value IS NOT NULL
