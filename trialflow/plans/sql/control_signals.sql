-- START/STOP events from two-byte control frames.
SELECT DISTINCT acq_id, seq, ts,
       CASE hex(payload) WHEN '0100' THEN 'START' ELSE 'STOP' END AS signal
FROM readings
WHERE kind = 'control' AND ts IS NOT NULL AND hex(payload) IN ('0100', '0000')
