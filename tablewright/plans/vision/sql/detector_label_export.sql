-- uses: annotation_boxes, listed_classes
WITH boxes AS (
    SELECT job, split_part(image_file_name, '.', 1) AS stem, line_no, box_no, class_id,
           [(round_even(x, 0)::DECIMAL(18, 0) * 0.0001)::VARCHAR FOR x IN [
               (10000.0::DOUBLE * box_left + 5000.0 * box_width) / image_width,
               (10000.0::DOUBLE * box_top + 5000.0 * box_height) / image_height,
               10000.0::DOUBLE * box_width / image_width, 10000.0::DOUBLE * box_height / image_height]] AS numbers
    FROM annotation_boxes
    JOIN (SELECT job, class_name, min(old_id) AS class_id FROM listed_classes GROUP BY ALL) USING (job, class_name)
)
SELECT job, stem, count(*) AS n_boxes,
       string_agg(class_id || ' ' || array_to_string(numbers, ' ') || chr(10), '' ORDER BY line_no, box_no)
           AS label_text
FROM boxes GROUP BY job, stem
