-- Long-form series: one row per non-null, non-NaN channel value.
SELECT cohort, run_id, channel, seq, t_s, value FROM (
  SELECT cohort, run_id, 'force_n' AS channel, seq, t_s, force_n AS value FROM trial_samples
  UNION ALL SELECT cohort, run_id, 'feed_mm_s', seq, t_s, feed_mm_s FROM trial_samples
  UNION ALL SELECT cohort, run_id, 'temp_ch1_c', seq, t_s, temp_ch1_c FROM trial_samples
  UNION ALL SELECT cohort, run_id, 'temp_ch2_c', seq, t_s, temp_ch2_c FROM trial_samples
) WHERE value IS NOT NULL AND NOT isnan(value)
