WITH lines AS (
    SELECT split_part(path, '/', 2) AS job, generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no,
           unnest(string_split(body, chr(10))) AS line
    FROM vision_files WHERE regexp_full_match(path, 'yard/[^/]+/output\.manifest')
),
records AS (
    SELECT job, line_no, doc ->> 'source-ref' AS source, doc -> '$.gt-boxes.image_size[*]' AS sizes,
           doc -> '$.gt-boxes.annotations[*]' AS boxes, doc -> '$.gt-boxes-metadata.class-map' AS class_map
    FROM (SELECT *, if(json_valid(line), line, NULL)::JSON AS doc FROM lines)
),
boxes AS (
    SELECT job, line_no, box_no, split_part(source, '/', -1) AS image_file_name,
           class_map ->> ('$."' || (box ->> 'class_id') || '"') AS class_name,
           [if(json_type(x) IN ('BIGINT', 'UBIGINT'), try_cast(x AS INT), NULL) FOR x IN [
               (box -> 'left'), (box -> 'top'), (box -> 'height'), (box -> 'width'),
               (sizes[1] -> 'width'), (sizes[1] -> 'height')]] AS n
    FROM (SELECT *, generate_subscripts(boxes, 1)::INT AS box_no, unnest(boxes) AS box FROM records)
    WHERE source IS NOT NULL AND len(sizes) = 1
)
SELECT job, line_no, box_no, image_file_name, class_name, n[1] AS box_left, n[2] AS box_top, n[3] AS box_height,
       n[4] AS box_width, n[5] AS image_width, n[6] AS image_height
FROM boxes
QUALIFY bool_and(class_name IS NOT NULL AND list_count(n) = 6 AND n[5] > 0 AND n[6] > 0)
    OVER (PARTITION BY job, line_no)
