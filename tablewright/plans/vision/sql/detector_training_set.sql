-- uses: detector_label_export, label_dataset_merge, listed_classes, merged_vocabulary
WITH lines AS (
    SELECT job, stem, generate_subscripts(texts, 1) AS box_no, string_split(unnest(texts), ' ') AS parts
    FROM (SELECT *, string_split(rtrim(label_text, chr(10)), chr(10)) AS texts FROM detector_label_export)
),
boxes AS (
    SELECT job, stem, 'manifest' AS origin, box_no, class_id, parts[2:]::DOUBLE[] AS place
    FROM (SELECT *, parts[1]::INT AS old_id FROM lines)
    JOIN listed_classes USING (job, old_id) JOIN merged_vocabulary USING (class_name)
    UNION ALL
    SELECT job, stem, 'text', box_no, class_id, [cx, cy, w, h] FROM label_dataset_merge ANTI JOIN lines USING (job, stem)
),
images AS (
    SELECT job, stem, origin, list(class_id ORDER BY box_no) AS class_ids,
           flatten(list(place ORDER BY box_no)) AS coordinates
    FROM boxes GROUP BY job, stem, origin
),
frames AS (
    SELECT split_part(path, '/', 2) AS job, split_part(path, '/', 4) AS name, unnest(['manifest', 'text']) AS origin,
           unnest([split_part(name, '.', 1), regexp_replace(name, '\.[^.]*$', '')]) AS stem, path, width, height
    FROM vision_files WHERE regexp_full_match(path, 'yard/[^/]+/images/[^/]+') AND width > 0 AND height > 0
)
SELECT job, stem, origin, path AS image_path, width, height, class_ids, coordinates,
       (SELECT count(*)::INT FROM merged_vocabulary) AS n_classes
FROM images JOIN frames USING (job, stem, origin)
QUALIFY path = min(path) OVER (PARTITION BY job, stem)
