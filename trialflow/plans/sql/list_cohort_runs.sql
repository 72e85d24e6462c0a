-- Which stored files are runs of a cohort folder.
SELECT path,
       length > 0 AND regexp_matches(path, '^/lab/trials/[^/]+/[^/]+\.csv$') AS is_run,
       CASE WHEN length > 0 AND regexp_matches(path, '^/lab/trials/[^/]+/[^/]+\.csv$')
            THEN regexp_extract(path, '^/lab/trials/([^/]+)/([^/]+)\.csv$', 1) END AS cohort,
       CASE WHEN length > 0 AND regexp_matches(path, '^/lab/trials/[^/]+/[^/]+\.csv$')
            THEN regexp_extract(path, '^/lab/trials/([^/]+)/([^/]+)\.csv$', 2) END AS run_id
FROM trial_files
