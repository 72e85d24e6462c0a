-- Latest specimen and room temperature at or before each force row's time.
WITH s AS (
  SELECT cohort, run_id, seq, t_s,
         CASE WHEN isnan(force_n) THEN NULL ELSE force_n END AS force_n,
         CASE WHEN isnan(temp_ch1_c) THEN NULL ELSE temp_ch1_c END AS temp_ch1_c,
         CASE WHEN isnan(temp_ch2_c) THEN NULL ELSE temp_ch2_c END AS temp_ch2_c
  FROM trial_samples
), f AS (SELECT * FROM s WHERE force_n IS NOT NULL)
SELECT f.cohort, f.run_id, f.seq, f.t_s, f.force_n,
       (SELECT arg_max(c.temp_ch1_c, (c.t_s, c.seq)) FROM s c
         WHERE c.cohort = f.cohort AND c.run_id = f.run_id AND c.temp_ch1_c IS NOT NULL AND c.t_s <= f.t_s) AS temp_ch1_c,
       (SELECT arg_max(c.temp_ch2_c, (c.t_s, c.seq)) FROM s c
         WHERE c.cohort = f.cohort AND c.run_id = f.run_id AND c.temp_ch2_c IS NOT NULL AND c.t_s <= f.t_s) AS temp_ch2_c
FROM f
