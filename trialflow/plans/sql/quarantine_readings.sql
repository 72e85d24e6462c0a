-- Readings that break a frame rule, with the first rule they break.
WITH r AS (SELECT DISTINCT * FROM readings), c AS (
  SELECT acq_id, seq, kind,
    CASE WHEN ts IS NULL THEN 'null_ts'
         WHEN kind IS NULL OR kind NOT IN ('force', 'temp', 'feed', 'control') THEN 'unknown_kind'
         WHEN kind = 'force' AND (counts IS NULL OR len(counts) < 3) THEN 'force_short'
         WHEN kind = 'temp' AND (temps IS NULL OR len(temps) < 3) THEN 'temp_short'
         WHEN kind = 'temp' AND (isnan(temps[2]) OR isnan(temps[3])) THEN 'temp_nan'
         WHEN kind = 'feed' AND (payload IS NULL OR octet_length(payload) <> 4) THEN 'feed_length'
         -- exponent bits all set (NaN or infinity): first hex digit 7 or F, then F and 8..F
         WHEN kind = 'feed' AND substr(hex(payload), 1, 1) IN ('7', 'F')
              AND substr(hex(payload), 2, 2) IN ('F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'feed_nan'
         WHEN kind = 'control' AND (payload IS NULL OR hex(payload) NOT IN ('0100', '0000')) THEN 'control_frame'
    END AS reason
  FROM r
)
SELECT acq_id, seq, kind, reason FROM c WHERE reason IS NOT NULL
