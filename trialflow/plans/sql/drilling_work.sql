-- Depth and axial work per run between contact onset and stop signal.
WITH s AS (
  SELECT cohort, run_id, seq, t_s, CASE WHEN NOT isnan(force_n) THEN force_n END AS force_n, CASE WHEN NOT isnan(feed_mm_s) THEN feed_mm_s END AS feed_mm_s,
         CASE WHEN NOT isnan(temp_ch1_c) THEN temp_ch1_c END AS temp_ch1_c, is_stop
  FROM (SELECT * FROM followup_samples UNION ALL
        SELECT * FROM trial_samples WHERE (cohort, run_id) NOT IN (SELECT (cohort, run_id) FROM followup_samples))
), o AS (
  SELECT cohort, run_id, min(seq) AS onset_seq, arg_min(t_s, seq) AS onset_s FROM s WHERE force_n > 0.5 GROUP BY ALL
), d AS (
  SELECT o.*, (SELECT arg_min(t_s, seq) FROM s WHERE s.cohort = o.cohort AND s.run_id = o.run_id AND is_stop AND seq >= onset_seq) AS stop_s
  FROM o
), f AS (
  SELECT s.*, c.feed_mm_s AS nominal, onset_s, stop_s,
         last_value(s.feed_mm_s IGNORE NULLS) OVER (PARTITION BY s.cohort, s.run_id ORDER BY t_s, seq ROWS UNBOUNDED PRECEDING) AS logged
  FROM s JOIN cohorts c USING (cohort) JOIN d USING (cohort, run_id) WHERE mode <> 'interval'
), p AS (
  SELECT cohort, run_id, force_n, coalesce(nominal, logged, 0) AS speed,
         lead(t_s) OVER (PARTITION BY cohort, run_id ORDER BY t_s, seq) - t_s AS lasted
  FROM f WHERE force_n IS NOT NULL AND t_s BETWEEN onset_s AND stop_s
), w AS (
  SELECT cohort, run_id, sum(speed * lasted) AS depth_mm, sum(force_n * speed * lasted) AS work_mj
  FROM p GROUP BY cohort, run_id HAVING count(*) >= 2
)
SELECT *, CASE WHEN depth_mm <> 0 THEN work_mj / depth_mm END AS mean_force_n FROM w
