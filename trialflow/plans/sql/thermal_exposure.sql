-- Time at or above 47 degrees per run; a temperature holds until the next.
WITH s AS (
  SELECT cohort, run_id, seq, t_s, CASE WHEN NOT isnan(force_n) THEN force_n END AS force_n, CASE WHEN NOT isnan(feed_mm_s) THEN feed_mm_s END AS feed_mm_s,
         CASE WHEN NOT isnan(temp_ch1_c) THEN temp_ch1_c END AS temp_ch1_c, is_stop
  FROM (SELECT * FROM followup_samples UNION ALL
        SELECT * FROM trial_samples WHERE (cohort, run_id) NOT IN (SELECT (cohort, run_id) FROM followup_samples))
), p AS (
  SELECT *, temp_ch1_c >= 47 AS hot, coalesce(lead(t_s) OVER w, t_s) AS until,
         row_number() OVER w - row_number() OVER (PARTITION BY cohort, run_id, temp_ch1_c >= 47 ORDER BY t_s, seq) AS stretch
  FROM s WHERE temp_ch1_c IS NOT NULL WINDOW w AS (PARTITION BY cohort, run_id ORDER BY t_s, seq)
), h AS (
  SELECT cohort, run_id, hot, min(t_s) AS a, max(until) - min(t_s) AS lasted FROM p GROUP BY cohort, run_id, hot, stretch
)
SELECT cohort, run_id, min(a) FILTER (WHERE hot) AS first_hot_s, coalesce(sum(lasted) FILTER (WHERE hot), 0) AS hot_s,
       coalesce(max(lasted) FILTER (WHERE hot), 0) AS longest_hot_s
FROM h GROUP BY cohort, run_id
