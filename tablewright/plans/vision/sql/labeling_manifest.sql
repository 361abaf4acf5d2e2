SELECT 'store://vision/' || path AS source_ref, split_part(path, '/', 2) AS job,
       count(*) OVER (PARTITION BY split_part(path, '/', 2)) AS job_images
FROM vision_files WHERE regexp_matches(path, '^yard/[^/]+/images/') AND contains(path, '.jpg')
