-- Readings outside every run, per session and kind.
WITH s AS (
  SELECT DISTINCT acq_id, seq, ts, CASE hex(payload) WHEN '0100' THEN 'START' ELSE 'STOP' END AS signal
  FROM readings WHERE kind = 'control' AND ts IS NOT NULL AND hex(payload) IN ('0100', '0000')
), n AS (
  SELECT *, coalesce(sum(CASE WHEN signal = 'STOP' THEN 1 ELSE 0 END) OVER (
              PARTITION BY acq_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k
  FROM s
), e AS (
  SELECT *, (k * 11000000 + max(epoch_us(ts) - k * 11000000) OVER (
              PARTITION BY acq_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS eus
  FROM n
), g AS (
  SELECT acq_id, k, count(*) FILTER (WHERE signal = 'START') AS n_starts,
         min(eus) FILTER (WHERE signal = 'START') AS o, max(eus) FILTER (WHERE signal = 'STOP') AS st
  FROM e GROUP BY acq_id, k
), runs AS (
  SELECT acq_id, acq_id || '_output_' || strftime(make_timestamp(o), '%Y%m%d_%H%M%S') AS run_id,
         o, st, (st + 11000000)::BIGINT AS cl, n_starts
  FROM g WHERE n_starts > 0
)
, r AS (SELECT DISTINCT acq_id, seq, ts, kind FROM readings WHERE ts IS NOT NULL),
inside AS (SELECT r.acq_id, r.seq FROM r JOIN runs ON r.acq_id = runs.acq_id AND epoch_us(r.ts) >= runs.o AND (runs.st IS NULL OR epoch_us(r.ts) < runs.cl))
SELECT acq_id, kind, count(*) AS n_idle FROM r ANTI JOIN inside USING (acq_id, seq) GROUP BY acq_id, kind
