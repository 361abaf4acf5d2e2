-- uses: label_groups
WITH frames AS (
    SELECT split_part(path, '/', 2) AS job, regexp_replace(split_part(path, '/', 4), '\.[^.]+$', '') AS stem,
           min(path) AS image_path, arg_min(width, path) AS across, arg_min(height, path) AS down
    FROM vision_files WHERE regexp_full_match(path, 'yard/[^/]+/images/[^/]+\.[^/.]+') AND width > 0 AND height > 0
    GROUP BY ALL
)
SELECT job, stem, box_no, image_path, try_cast(class AS INT) AS class_id,
       (cx - w / 2) * across AS box_left, (cy - h / 2) * down AS box_top, w * across AS box_width,
       h * down AS box_height,
       box_left < -0.01 OR box_top < -0.01 OR box_left + box_width > across + 0.01 OR box_top + box_height > down + 0.01
           AS outside
FROM label_groups JOIN frames USING (job, stem)
QUALIFY bool_and(regexp_full_match(class, '\d{1,9}')) OVER (PARTITION BY job, stem)
