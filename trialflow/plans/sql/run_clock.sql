-- Elapsed time on the run clock of each reading inside a run.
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
  SELECT acq_id, k, min(eus) FILTER (WHERE signal = 'START') AS o, max(eus) FILTER (WHERE signal = 'STOP') AS st
  FROM e GROUP BY acq_id, k
), seg AS (
  SELECT e.acq_id, e.acq_id || '_output_' || strftime(make_timestamp(g.o), '%Y%m%d_%H%M%S') AS run_id,
         e.eus AS seg_start,
         coalesce(lead(e.eus) OVER (PARTITION BY e.acq_id, e.k ORDER BY e.eus, e.ts, e.seq), g.st + 11000000) AS seg_end
  FROM e JOIN g USING (acq_id, k) WHERE e.signal = 'START'
), r AS (SELECT DISTINCT acq_id, seq, ts, kind, counts, payload FROM readings WHERE ts IS NOT NULL),
a AS (
  SELECT r.*, seg.run_id, seg.seg_start, epoch_us(r.ts) AS us
  FROM r JOIN seg ON r.acq_id = seg.acq_id AND epoch_us(r.ts) >= seg.seg_start AND (seg.seg_end IS NULL OR epoch_us(r.ts) < seg.seg_end)
)
, ff AS (SELECT run_id, seg_start, min(us) AS first_force FROM a WHERE kind = 'force' AND len(counts) >= 3 GROUP BY 1, 2),
c AS (SELECT a.*, CASE WHEN coalesce(q.layout, 'A') = 'B' THEN ff.first_force ELSE a.seg_start END AS origin
      FROM a LEFT JOIN ff USING (run_id, seg_start) LEFT JOIN acquisitions q USING (acq_id))
SELECT acq_id, seq, run_id, kind, CASE WHEN us >= origin THEN (us - origin) / 1e6 END AS t_s FROM c
