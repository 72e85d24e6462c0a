-- Observed logging rate per session and kind.
WITH r AS (SELECT DISTINCT acq_id, seq, ts, kind FROM readings
           WHERE ts IS NOT NULL AND kind IN ('force', 'temp', 'feed', 'control'))
SELECT acq_id, kind, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
       CASE WHEN count(*) >= 2 AND epoch_us(max(ts)) > epoch_us(min(ts))
            THEN (count(*) - 1) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) END AS rate_hz
FROM r GROUP BY acq_id, kind
