-- Cohort summary with corrected rules: zero times kept, means over runs with the value.
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(feed_mm_s) THEN NULL ELSE feed_mm_s END AS feed_mm_s,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
         CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c, is_stop
  FROM trial_samples
), r AS (
  SELECT cohort, run_id, max(force_n) AS peak, max(temp_ch1_c) AS mt,
         arg_min(temp_ch1_c, seq) FILTER (WHERE temp_ch1_c IS NOT NULL) AS ft,
         min(seq) FILTER (WHERE force_n > 0.5) AS oseq,
         arg_min(t_s, seq) FILTER (WHERE force_n > 0.5) AS onset
  FROM s GROUP BY cohort, run_id
), st AS (
  SELECT s.cohort, s.run_id, arg_min(s.t_s, s.seq) AS stop
  FROM s JOIN r USING (cohort, run_id) WHERE s.is_stop AND s.seq >= r.oseq GROUP BY 1, 2
), m AS (
  SELECT r.cohort, peak, mt, mt - ft AS rise, stop - onset AS drill FROM r LEFT JOIN st USING (cohort, run_id)
), c AS (
  SELECT cohort, count(*) AS n,
         count(peak) AS np, sum(peak::DECIMAL(38,18)) AS sp, count(rise) AS nr, sum(rise::DECIMAL(38,18)) AS sr,
         count(mt) AS nm, sum(mt::DECIMAL(38,18)) AS sm, count(drill) AS nd, sum(drill::DECIMAL(38,18)) AS sd
  FROM m GROUP BY cohort
), names AS (SELECT cohort FROM cohorts UNION SELECT cohort FROM trial_samples)
SELECT names.cohort, coalesce(n, 0)::BIGINT AS n_runs,
       CASE WHEN n IS NULL THEN 0.0 WHEN np = 0 THEN NULL ELSE round_even(sp * 100 / np, 0) / 100 END::DOUBLE AS avg_max_force,
       CASE WHEN n IS NULL THEN 0.0 WHEN nr = 0 THEN NULL ELSE round_even(sr * 100 / nr, 0) / 100 END::DOUBLE AS avg_temp_rise,
       CASE WHEN n IS NULL THEN 0.0 WHEN nm = 0 THEN NULL ELSE round_even(sm * 100 / nm, 0) / 100 END::DOUBLE AS avg_max_temp,
       CASE WHEN n IS NULL THEN 0.0 WHEN nd = 0 THEN NULL ELSE round_even(sd * 100 / nd, 0) / 100 END::DOUBLE AS avg_drill_time
FROM names LEFT JOIN c USING (cohort)
