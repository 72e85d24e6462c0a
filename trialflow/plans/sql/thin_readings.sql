-- The latest reading per session, kind and epoch-aligned sampling period.
WITH r AS (
  SELECT DISTINCT r.* FROM readings r WHERE ts IS NOT NULL AND kind IN ('force', 'temp', 'feed', 'control')
), k AS (
  SELECT r.*, CASE WHEN kind = 'control' THEN -1 - seq
                   WHEN kind = 'temp' AND a.layout = 'B' THEN epoch_us(ts) // 100000
                   ELSE epoch_us(ts) // 10000 END AS w
  FROM r LEFT JOIN acquisitions a USING (acq_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY acq_id, kind, w ORDER BY ts DESC, seq DESC) AS rn FROM k
)
SELECT acq_id, seq, ts, kind, counts, temps, payload FROM ranked WHERE rn = 1
