WITH files AS (
    SELECT split_part(path, '/', 2) AS job, split_part(path, '/', 4)[:-5] AS stem,
           regexp_extract_all(body, '\S+') AS tokens
    FROM vision_files WHERE regexp_full_match(path, 'yard/[^/]+/labels/[^/]+\.txt')
)
SELECT job, stem, n::INT + 1 AS box_no, tokens[5 * n + 1] AS class,
       try_cast(tokens[5 * n + 2] AS DOUBLE) AS cx, try_cast(tokens[5 * n + 3] AS DOUBLE) AS cy,
       try_cast(tokens[5 * n + 4] AS DOUBLE) AS w, try_cast(tokens[5 * n + 5] AS DOUBLE) AS h
FROM (SELECT *, unnest(range(len(tokens) // 5)) AS n FROM files)
WHERE len(tokens) % 5 = 0 AND list_bool_and([regexp_full_match(t, '-?\d+(\.\d+)?') FOR t IN tokens])
