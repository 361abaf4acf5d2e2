-- uses: label_groups, listed_classes, merged_vocabulary
SELECT job, stem, box_no, old_id, class_name, class_id, cx, cy, w, h
FROM (SELECT *, if(regexp_full_match(class, '\d+'), try_cast(class AS INT), NULL) AS old_id FROM label_groups)
LEFT JOIN listed_classes USING (job, old_id) LEFT JOIN merged_vocabulary USING (class_name)
QUALIFY bool_and(class_id IS NOT NULL) OVER (PARTITION BY job, stem)
