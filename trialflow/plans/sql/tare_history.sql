-- Accepted tares per rig across sessions and their change.
WITH f AS (SELECT DISTINCT acq_id, seq, ts, counts FROM readings WHERE kind = 'force' AND ts IS NOT NULL),
     t AS (SELECT acq_id, arg_min(counts, (ts, seq)) AS c FROM f GROUP BY acq_id),
     a AS (SELECT a.rig, t.acq_id, a.opened_at, t.c[3] AS tare_z FROM t JOIN acquisitions a USING (acq_id) WHERE len(t.c) >= 3)
SELECT rig, acq_id, opened_at, tare_z, tare_z / 1e6 AS tare_n,
       tare_z - lag(tare_z) OVER (PARTITION BY rig ORDER BY opened_at, acq_id) AS tare_change
FROM a
