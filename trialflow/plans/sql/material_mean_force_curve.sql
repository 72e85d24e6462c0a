-- Mean force per material in half-second bins after each run's contact onset.
WITH s AS (
  SELECT cohort, run_id, seq, CASE WHEN isnan(t_s) THEN NULL ELSE t_s END AS t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(feed_mm_s) THEN NULL ELSE feed_mm_s END AS feed_mm_s,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
         CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c, is_stop
  FROM trial_samples
), o AS (SELECT cohort, run_id, arg_min(t_s, seq) FILTER (WHERE force_n > 0.5) AS onset FROM s GROUP BY 1, 2),
l AS (SELECT DISTINCT cohort, run_id, material FROM run_materials),
p AS (SELECT l.material, s.cohort, s.run_id, floor((s.t_s - o.onset) / 0.5) AS bin, s.force_n
      FROM s JOIN o USING (cohort, run_id) JOIN l USING (cohort, run_id)
      WHERE o.onset IS NOT NULL AND s.force_n IS NOT NULL AND s.t_s >= o.onset)
SELECT material, bin * 0.5 AS bin_start_s, avg(force_n) AS mean_force_n, count(*) AS n_points,
       count(DISTINCT (cohort, run_id)) AS n_runs
FROM p GROUP BY material, bin
