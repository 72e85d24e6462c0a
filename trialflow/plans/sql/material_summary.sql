-- Per material: labelled runs and plain means of run metrics (zero times kept).
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c, is_stop
  FROM trial_samples
), r AS (
  SELECT cohort, run_id, max(force_n) AS pf, max(temp_ch1_c) AS pt,
         arg_min(temp_ch1_c, seq) FILTER (WHERE temp_ch1_c IS NOT NULL) AS ft,
         min(seq) FILTER (WHERE force_n > 0.5) AS oseq,
         arg_min(t_s, seq) FILTER (WHERE force_n > 0.5) AS onset
  FROM s GROUP BY 1, 2
), st AS (
  SELECT s.cohort, s.run_id, arg_min(s.t_s, s.seq) AS stop
  FROM s JOIN r USING (cohort, run_id) WHERE s.is_stop AND s.seq >= r.oseq GROUP BY 1, 2
), m AS (
  SELECT r.cohort, r.run_id, pf, pt, pt - ft AS rise, stop - onset AS drill
  FROM r LEFT JOIN st USING (cohort, run_id)
), l AS (SELECT DISTINCT cohort, run_id, material FROM run_materials)
SELECT material, count(*) AS n_runs, avg(pf) AS avg_peak_force, avg(rise) AS avg_temp_rise,
       avg(pt) AS avg_peak_temp, avg(drill) AS avg_drill_time
FROM m JOIN l USING (cohort, run_id) GROUP BY material
