-- Specimen and room temperature from slots 1 and 2 (zero-based).
SELECT DISTINCT acq_id, seq, ts,
       CASE WHEN isnan(temps[2]) THEN NULL ELSE temps[2]::DOUBLE END AS temp_ch1_c,
       CASE WHEN isnan(temps[3]) THEN NULL ELSE temps[3]::DOUBLE END AS temp_ch2_c
FROM readings WHERE kind = 'temp' AND ts IS NOT NULL
