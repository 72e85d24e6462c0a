-- Consume-once feed rate for each calibrated force reading of a run.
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
, f AS (SELECT acq_id, arg_min(seq, (ts, seq)) AS tare_seq, arg_min(counts, (ts, seq)) AS c FROM r WHERE kind = 'force' GROUP BY acq_id),
force AS (SELECT a.acq_id, a.seq, a.run_id, a.ts, (f.c[3] - a.counts[3])::DOUBLE / 1e6 AS force_n
          FROM a JOIN f USING (acq_id) WHERE a.kind = 'force' AND len(f.c) >= 3 AND len(a.counts) >= 3 AND a.seq <> f.tare_seq),
feed AS (SELECT acq_id, seq, run_id, ts,
         CASE WHEN ex = 255 AND mant <> 0 THEN NULL
              ELSE (CASE WHEN sgn = 1 THEN -1.0 ELSE 1.0 END) *
                   (CASE WHEN ex = 255 THEN 'inf'::DOUBLE WHEN ex = 0 THEN mant * pow(2.0, -149)
                         ELSE (mant + 8388608) * pow(2.0, ex - 150) END) END AS feed_mm_s
         FROM (SELECT a.*, bits >> 31 AS sgn, (bits >> 23) & 255 AS ex, bits & 8388607 AS mant
               FROM (SELECT a.*, ('0x' || hex(payload))::BIGINT AS bits FROM a WHERE kind = 'feed' AND octet_length(payload) = 4) a) x),
fb AS (SELECT run_id, seq, ts, 1 AS is_force, NULL::DOUBLE AS fv FROM force
         UNION ALL SELECT run_id, seq, ts, 0, feed_mm_s FROM feed WHERE feed_mm_s IS NOT NULL),
idx AS (SELECT *, sum(is_force) OVER (PARTITION BY run_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM fb),
latch AS (SELECT run_id, n + 1 AS n, arg_max(fv, (ts, seq)) AS feed_mm_s FROM idx WHERE is_force = 0 GROUP BY 1, 2),
force_n AS (SELECT run_id, seq, n FROM idx WHERE is_force = 1)
SELECT force.acq_id, force.seq, force.run_id, force.ts, force.force_n, latch.feed_mm_s
FROM force JOIN force_n USING (run_id, seq) LEFT JOIN latch USING (run_id, n)
