-- Feed rate from 4-byte big-endian IEEE-754 single frames (NaN as null).
WITH f AS (
  SELECT DISTINCT acq_id, seq, ts, ('0x' || hex(payload))::BIGINT AS bits
  FROM readings WHERE kind = 'feed' AND ts IS NOT NULL AND octet_length(payload) = 4
), d AS (
  SELECT acq_id, seq, ts, bits >> 31 AS sgn, (bits >> 23) & 255 AS ex, bits & 8388607 AS mant FROM f
)
SELECT acq_id, seq, ts,
       CASE WHEN ex = 255 AND mant <> 0 THEN NULL
            ELSE (CASE WHEN sgn = 1 THEN -1.0 ELSE 1.0 END) *
                 (CASE WHEN ex = 255 THEN 'inf'::DOUBLE
                       WHEN ex = 0 THEN mant * pow(2.0, -149)
                       ELSE (mant + 8388608) * pow(2.0, ex - 150) END) END AS feed_mm_s
FROM d
