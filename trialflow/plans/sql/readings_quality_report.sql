-- Per session: readings, copies, missing times, late arrivals and invalid readings.
WITH copies AS (SELECT acq_id, seq, count(*) AS n FROM readings GROUP BY 1, 2),
     r AS (SELECT DISTINCT * FROM readings),
     bad AS (
       SELECT acq_id, seq,
         ts IS NULL
         OR kind IS NULL OR kind NOT IN ('force', 'temp', 'feed', 'control')
         OR (kind = 'force' AND (counts IS NULL OR len(counts) < 3))
         OR (kind = 'temp' AND (temps IS NULL OR len(temps) < 3 OR isnan(temps[2]) OR isnan(temps[3])))
         OR (kind = 'feed' AND (payload IS NULL OR octet_length(payload) <> 4
              OR (substr(hex(payload), 1, 1) IN ('7', 'F') AND substr(hex(payload), 2, 2) IN ('F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF'))))
         OR (kind = 'control' AND (payload IS NULL OR hex(payload) NOT IN ('0100', '0000'))) AS invalid
       FROM r),
     late AS (
       SELECT acq_id, ts < max(ts) OVER (PARTITION BY acq_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
       FROM r WHERE ts IS NOT NULL)
SELECT c.acq_id, c.n_rows, c.n_repeats, n.n_null_ts, n.n_invalid, coalesce(l.n_late, 0) AS n_late
FROM (SELECT acq_id, count(*) AS n_rows, sum(n - 1)::BIGINT AS n_repeats FROM copies GROUP BY 1) c
JOIN (SELECT r.acq_id, count(*) FILTER (WHERE r.ts IS NULL) AS n_null_ts, count(*) FILTER (WHERE b.invalid) AS n_invalid
      FROM r JOIN bad b USING (acq_id, seq) GROUP BY 1) n USING (acq_id)
LEFT JOIN (SELECT acq_id, count(*) FILTER (WHERE is_late) AS n_late FROM late GROUP BY 1) l USING (acq_id)
