-- Shared and separate display ranges over horizon-trimmed rows.
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(feed_mm_s) THEN NULL ELSE feed_mm_s END AS feed_mm_s,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
         CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c, is_stop
  FROM trial_samples
), h AS (
  SELECT cohort, run_id, arg_max(t_s, seq) FILTER (WHERE temp_ch1_c IS NOT NULL) AS l1,
         arg_max(t_s, seq) FILTER (WHERE temp_ch2_c IS NOT NULL) AS l2
  FROM s GROUP BY 1, 2
), t AS (
  SELECT s.* FROM s JOIN h USING (cohort, run_id) WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND t_s <= least(l1, l2)
), a AS (
  SELECT cohort, run_id, min(force_n) AS fmin, max(force_n) AS fmax,
         least(min(temp_ch1_c), min(temp_ch2_c)) AS tmin, greatest(max(temp_ch1_c), max(temp_ch2_c)) AS tmax
  FROM t GROUP BY 1, 2
)
SELECT cohort, run_id,
       floor(fmin / 10) * 10 AS force_lo, floor(greatest(fmax, tmax) / 10) * 10 + 10 AS force_hi,
       CASE WHEN tmin IS NOT NULL THEN greatest(20, floor(tmin / 10) * 10) END AS temp_lo,
       floor(greatest(fmax, tmax) / 10) * 10 + 10 AS temp_hi,
       floor(fmin / 10) * 10 AS sep_force_lo, floor(fmax / 10) * 10 + 10 AS sep_force_hi,
       CASE WHEN tmin IS NOT NULL THEN greatest(20, floor(tmin / 5) * 5) END AS sep_temp_lo,
       floor(tmax / 5) * 5 + 5 AS sep_temp_hi
FROM a
