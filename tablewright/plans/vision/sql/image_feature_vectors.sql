-- uses: class_images, readable_pixels
WITH across AS (
    SELECT *, unnest(range(8 * x // width, (8 * x + 7) // width + 1)) AS i
    FROM readable_pixels SEMI JOIN class_images USING (path)
),
covered AS (SELECT *, unnest(range(8 * y // height, (8 * y + 7) // height + 1)) AS j FROM across),
cells AS (
    SELECT path, j, i, unnest(if(channels = 1, [0, 1, 2], [channel])) AS c,
           sum(v * (least(8 * x + 8, (i + 1) * width) - greatest(8 * x, i * width))
                 * (least(8 * y + 8, (j + 1) * height) - greatest(8 * y, j * height))) / max(width * height) AS mean
    FROM covered GROUP BY path, j, i, channels, channel
)
SELECT path, dataset, split, label,
       list((mean / 255 - [0.485, 0.456, 0.406][c + 1]) / [0.229, 0.224, 0.225][c + 1] ORDER BY j, i, c) AS features
FROM class_images JOIN cells USING (path) GROUP BY ALL
