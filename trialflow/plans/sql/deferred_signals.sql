-- Control signals whose effect waited for a run's logging tail.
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
  FROM n)
SELECT acq_id, seq, signal, ts, make_timestamptz(eus) AS effective_at, (eus - epoch_us(ts)) / 1e6 AS delay_s
FROM e WHERE eus > epoch_us(ts)
