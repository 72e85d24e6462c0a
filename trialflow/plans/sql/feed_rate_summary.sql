-- Feed-rate values per run of a force-regulated cohort.
WITH s AS (SELECT cohort, run_id, seq, CASE WHEN isnan(t.feed_mm_s) THEN NULL ELSE t.feed_mm_s END AS feed
           FROM trial_samples t JOIN cohorts c USING (cohort) WHERE c.layout = 'B')
SELECT cohort, run_id, count(feed) AS n_feed, avg(feed) AS mean_feed, min(feed) AS min_feed, max(feed) AS max_feed,
       arg_max(feed, seq) FILTER (WHERE feed IS NOT NULL) AS last_feed
FROM s GROUP BY 1, 2
