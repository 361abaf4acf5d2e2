-- uses: fare_analysis_table
SELECT year, month, startseg, fare_basis, count(*) AS tickets, avg(fix_fare) AS mean_fare,
       median(fix_fare) AS median_fare, min(fix_fare) AS min_fare, max(fix_fare) AS max_fare,
       avg(total_sold_seats) AS mean_sold_seats
FROM fare_analysis_table
GROUP BY CUBE (year, month, startseg, fare_basis)
HAVING count(*) > 0
