-- uses: class_images
SELECT dataset, label, (row_number() OVER (PARTITION BY dataset ORDER BY label) - 1)::INT AS label_index,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM class_images GROUP BY dataset, label
