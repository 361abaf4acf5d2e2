-- uses: fare_analysis_table
WITH hours AS (
    SELECT airport, observed_at::DATE AS day, if(isfinite(temperature), temperature, NULL) AS t,
           if(isfinite(rain_mm), rain_mm, 0) AS rain, cloud_tenths
    FROM airport_weather
    QUALIFY observation_id = max(observation_id) OVER (PARTITION BY airport, observed_at)
),
days AS (
    SELECT airport, day, min(t) AS temp_min, max(t) AS temp_max, avg(t) AS temp_avg, sum(rain) AS precipitation_total,
           avg(cloud_tenths) AS cloudiness
    FROM hours GROUP BY ALL
)
SELECT f.*, bought.* EXCLUDE (airport, day),
       flown.temp_min AS departure_temp_min, flown.temp_max AS departure_temp_max, flown.temp_avg AS departure_temp_avg,
       flown.precipitation_total AS departure_precipitation_total, flown.cloudiness AS departure_cloudiness
FROM fare_analysis_table f
LEFT JOIN days bought ON bought.airport = startseg AND bought.day = capture_date
LEFT JOIN days flown ON flown.airport = startseg AND flown.day = flight_departure_date
