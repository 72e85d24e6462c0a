-- Per rig and UTC day: sessions, readings, runs opened and drilling seconds.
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
, r AS (SELECT DISTINCT acq_id, seq, ts FROM readings WHERE ts IS NOT NULL),
d AS (SELECT a.rig, CAST(timezone('UTC', r.ts) AS DATE) AS day, count(DISTINCT r.acq_id) AS n_sessions, count(*) AS n_readings
      FROM r JOIN acquisitions a USING (acq_id) GROUP BY 1, 2),
q AS (SELECT a.rig, CAST(timezone('UTC', make_timestamptz(runs.o)) AS DATE) AS day, count(*) AS n_runs,
             coalesce(sum((runs.st - runs.o) / 1e6), 0.0) AS drilling_s
      FROM runs JOIN acquisitions a USING (acq_id) GROUP BY 1, 2)
SELECT rig, day, n_sessions, n_readings, coalesce(n_runs, 0) AS n_runs, coalesce(drilling_s, 0.0) AS drilling_s
FROM d LEFT JOIN q USING (rig, day)
