-- Each session's first force reading by (ts, seq) is its tare.
WITH f AS (SELECT DISTINCT acq_id, seq, ts, counts FROM readings WHERE kind = 'force' AND ts IS NOT NULL),
     t AS (SELECT acq_id, arg_min(seq, (ts, seq)) AS tare_seq, min(ts) AS tare_ts,
                  arg_min(counts, (ts, seq)) AS c FROM f GROUP BY acq_id)
SELECT acq_id, tare_seq, tare_ts,
       CASE WHEN len(c) >= 3 THEN c[3] END AS tare_z,
       CASE WHEN len(c) >= 3 THEN 'accepted' ELSE 'rejected' END AS status
FROM t
