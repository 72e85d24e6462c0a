-- Folder summary per cohort: sums of non-null run values over all runs,
-- force mean null if any run lacks a peak, half-even rounding at 2 places.
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c, is_stop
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
  SELECT r.cohort, peak, mt, mt - ft AS rise,
         CASE WHEN onset IS NULL OR stop IS NULL OR onset = 0 OR stop = 0 THEN NULL ELSE stop - onset END AS drill
  FROM r LEFT JOIN st USING (cohort, run_id)
), c AS (
  SELECT cohort, count(*) AS n, count(peak) AS np,
         sum(peak::DECIMAL(38,18)) AS sp, sum(rise::DECIMAL(38,18)) AS sr,
         sum(mt::DECIMAL(38,18)) AS sm, sum(drill::DECIMAL(38,18)) AS sd
  FROM m GROUP BY cohort
), names AS (SELECT cohort FROM cohorts UNION SELECT cohort FROM trial_samples)
SELECT names.cohort, coalesce(n, 0)::BIGINT AS n_runs,
       CASE WHEN n IS NULL THEN 0.0 WHEN np < n THEN NULL ELSE round_even(coalesce(sp, 0) * 100 / n, 0) / 100 END::DOUBLE AS avg_max_force,
       CASE WHEN n IS NULL THEN 0.0 ELSE round_even(coalesce(sr, 0) * 100 / n, 0) / 100 END::DOUBLE AS avg_temp_rise,
       CASE WHEN n IS NULL THEN 0.0 ELSE round_even(coalesce(sm, 0) * 100 / n, 0) / 100 END::DOUBLE AS avg_max_temp,
       CASE WHEN n IS NULL THEN 0.0 ELSE round_even(coalesce(sd, 0) * 100 / n, 0) / 100 END::DOUBLE AS avg_drill_time
FROM names LEFT JOIN c USING (cohort)
