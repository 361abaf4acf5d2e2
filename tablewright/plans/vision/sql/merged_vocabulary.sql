-- uses: listed_classes
SELECT class_name, (row_number() OVER (ORDER BY min(entry_id) NULLS LAST, class_name) - 1)::INT AS class_id
FROM (SELECT base_class.label AS class_name, entry_id FROM lookups UNION ALL SELECT class_name, NULL FROM listed_classes)
WHERE class_name IS NOT NULL GROUP BY class_name
