-- Per-run metrics of trial_samples (NaN counts as null).
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
         CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c,
         is_stop
  FROM trial_samples
), r AS (
  SELECT cohort, run_id, count(*) AS n_rows, max(force_n) AS peak_force, max(temp_ch1_c) AS peak_temp,
         arg_min(temp_ch1_c, seq) FILTER (WHERE temp_ch1_c IS NOT NULL) AS first_temp,
         min(seq) FILTER (WHERE force_n > 0.5) AS onset_seq,
         arg_min(t_s, seq) FILTER (WHERE force_n > 0.5) AS onset_s,
         arg_min(t_s, seq) FILTER (WHERE is_stop) AS breakthrough_s,
         arg_max(t_s, seq) FILTER (WHERE temp_ch1_c IS NOT NULL) AS l1,
         arg_max(t_s, seq) FILTER (WHERE temp_ch2_c IS NOT NULL) AS l2
  FROM s GROUP BY cohort, run_id
), st AS (
  SELECT s.cohort, s.run_id, arg_min(s.t_s, s.seq) AS stop_s
  FROM s JOIN r USING (cohort, run_id)
  WHERE s.is_stop AND s.seq >= r.onset_seq GROUP BY s.cohort, s.run_id
)
SELECT r.cohort, r.run_id, n_rows, peak_force, peak_temp, peak_temp - first_temp AS temp_rise,
       onset_s, stop_s,
       CASE WHEN onset_s IS NULL OR stop_s IS NULL OR onset_s = 0 OR stop_s = 0 THEN NULL ELSE stop_s - onset_s END AS drill_time_s,
       breakthrough_s,
       CASE WHEN l1 IS NULL OR l2 IS NULL THEN NULL ELSE least(l1, l2) END AS horizon_s
FROM r LEFT JOIN st USING (cohort, run_id)
