-- uses: fare_analysis_table
WITH cells AS (
    SELECT fix_fare, feature, x FROM (
        UNPIVOT fare_analysis_table
        ON sold_seats, available_seats, total_sold_seats, before_ss, remain_seats, remain_days, departure_hour,
           departure_minute, minute_of_day, peak, weekend, premium
        INTO NAME feature VALUE x
    )
    UNION ALL
    SELECT fix_fare, 'departureweekday_' || d, (departureweekday = d)::INT FROM fare_analysis_table, range(7) t(d)
    UNION ALL
    SELECT fix_fare, 'issueweekday_' || d, (issueweekday = d)::INT FROM fare_analysis_table, range(7) t(d)
),
screened AS (
    SELECT feature, var_pop(x) AS variance, var_pop(x) > 0.2 AS keep_by_variance,
           CASE WHEN min(x) < max(x) AND min(fix_fare) < max(fix_fare) THEN corr(x, fix_fare) END AS correlation
    FROM cells GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS rank FROM screened
