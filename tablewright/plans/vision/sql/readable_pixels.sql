SELECT path, width, height, channels, (n // channels % width)::INT AS x, (n // channels // width)::INT AS y,
       n % channels AS channel, v
FROM (
    SELECT path, width, height, channels, generate_subscripts(pixels, 1) - 1 AS n, unnest(pixels) AS v FROM vision_files
    WHERE width > 0 AND height > 0 AND channels IN (1, 3) AND len(pixels) = width::HUGEINT * height * channels
      AND len([p FOR p IN pixels IF p BETWEEN 0 AND 255]) = len(pixels)
)
