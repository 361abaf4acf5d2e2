SELECT path, split_part(path, '/', 1) AS dataset, split_part(path, '/', 2) AS split,
       if(split_part(path, '/', 3) LIKE '%Swell%', 'Swell', split_part(path, '/', 3)) AS label
FROM vision_files
WHERE len(string_split(path, '/')) = 4 AND split IN ('train', 'val') AND NOT contains(path, 'ipynb_checkpoints')
