-- Axial force in newtons against the session tare; the tare itself excluded.
WITH f AS (SELECT DISTINCT acq_id, seq, ts, counts FROM readings WHERE kind = 'force' AND ts IS NOT NULL),
     t AS (SELECT acq_id, arg_min(seq, (ts, seq)) AS tare_seq, arg_min(counts, (ts, seq)) AS c FROM f GROUP BY acq_id)
SELECT f.acq_id, f.seq, f.ts, (t.c[3] - f.counts[3])::DOUBLE / 1e6 AS force_n
FROM f JOIN t USING (acq_id)
WHERE len(t.c) >= 3 AND len(f.counts) >= 3 AND f.seq <> t.tare_seq
