-- Readings stamped more than 1 s before a reading that arrived earlier.
WITH r AS (SELECT DISTINCT acq_id, seq, ts, kind FROM readings WHERE ts IS NOT NULL),
     p AS (SELECT *, max(ts) OVER (PARTITION BY acq_id ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM r)
SELECT acq_id, seq, kind, ts, (epoch_us(pm) - epoch_us(ts)) / 1e6 AS lag_s
FROM p WHERE epoch_us(pm) - epoch_us(ts) > 1000000
