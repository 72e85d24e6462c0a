-- Files stored more than once with identical bytes.
WITH f AS (SELECT path, content FROM trial_files WHERE length > 0),
     g AS (SELECT content, count(*) AS n_copies, min(path) AS first_path FROM f GROUP BY content HAVING count(*) >= 2)
SELECT path, first_path, n_copies FROM f JOIN g USING (content)
