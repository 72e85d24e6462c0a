-- Drilling and pause phases of interval-drilling runs.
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
), k AS (
  SELECT cohort, run_id, t_s, t_s - lag(t_s) OVER (PARTITION BY cohort, run_id ORDER BY t_s) >= 0.5 AS resumed
  FROM s JOIN d USING (cohort, run_id) JOIN cohorts USING (cohort)
  WHERE mode = 'interval' AND force_n > 0.5 AND (stop_s IS NULL OR t_s <= stop_s)
), n AS (
  SELECT *, count(*) FILTER (WHERE resumed) OVER (PARTITION BY cohort, run_id ORDER BY t_s) AS k FROM k
), g AS (
  SELECT cohort, run_id, k, min(t_s) AS a, max(t_s) AS b FROM n GROUP BY cohort, run_id, k
), b AS (
  SELECT cohort, run_id, 2 * k + 1 AS phase_no, 'drilling' AS phase, a AS start_s, b AS end_s FROM g
  UNION ALL
  SELECT x.cohort, x.run_id, 2 * x.k, 'pause', y.b, x.a FROM g x JOIN g y ON x.cohort = y.cohort AND x.run_id = y.run_id AND x.k = y.k + 1
)
SELECT *, end_s - start_s AS duration_s, count(*) OVER (PARTITION BY cohort, run_id, phase) AS n_phases FROM b
