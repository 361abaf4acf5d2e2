SELECT job, generate_subscripts(entries, 1)::INT - 1 AS old_id, unnest(entries) ->> 'label' AS class_name
FROM (
    SELECT split_part(path, '/', 2) AS job, if(json_valid(body), body, NULL)::JSON -> '$.labels[*]' AS entries
    FROM vision_files WHERE regexp_full_match(path, 'yard/[^/]+/data\.json')
)
