-- The best cut of each layered run's feed rates into three layers, by trying every cut.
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
), v AS (
  SELECT cohort, run_id, list(s.feed_mm_s ORDER BY t_s, seq) AS f, list(t_s ORDER BY t_s, seq) AS t
  FROM s JOIN d USING (cohort, run_id) JOIN cohorts USING (cohort)
  WHERE mode = 'constant_force_layered' AND s.feed_mm_s IS NOT NULL AND t_s >= onset_s AND (stop_s IS NULL OR t_s < stop_s)
  GROUP BY cohort, run_id HAVING count(*) >= 15
), i AS (
  SELECT *, unnest(range(5, len(f) - 9)) AS i FROM v
), j AS (
  SELECT *, unnest(range(i + 5, len(f) - 4)) AS j FROM i
), c AS (
  SELECT *, round(list_var_pop(f[1:i]) * i + list_var_pop(f[i+1:j]) * (j - i) + list_var_pop(f[j+1:]) * (len(f) - j), 9) AS cost FROM j
), best AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY cohort, run_id ORDER BY cost, i, j) = 1
), l AS (
  SELECT *, unnest([1, 2, 3]) AS layer FROM best
), e AS (
  SELECT *, [1, i + 1, j + 1][layer] AS a, [i, j, len(f)][layer] AS b FROM l
)
SELECT cohort, run_id, layer, t[a] AS start_s, t[b] AS end_s, b - a + 1 AS n_values, list_avg(f[a:b]) AS mean_feed_mm_s FROM e
