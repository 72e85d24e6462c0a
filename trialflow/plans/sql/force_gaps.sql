-- Consecutive force samples (by t_s, then seq) more than 0.1 s apart.
WITH f AS (SELECT cohort, run_id, seq, t_s FROM trial_samples WHERE force_n IS NOT NULL AND NOT isnan(force_n)),
     p AS (SELECT *, lag(t_s) OVER (PARTITION BY cohort, run_id ORDER BY t_s, seq) AS pt FROM f)
SELECT cohort, run_id, pt AS gap_start_s, t_s AS gap_end_s, t_s - pt AS gap_s FROM p WHERE t_s - pt > 0.1
