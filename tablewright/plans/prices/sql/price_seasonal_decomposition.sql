-- uses: price_forecast_input
WITH days AS (
    SELECT board_id, grade, trade_date, demand, if(count(*) OVER around = 365, avg(demand) OVER around, NULL) AS trend,
           (trade_date - min(trade_date) OVER whole) % 365 AS phase
    FROM price_forecast_input WHERE demand IS NOT NULL
    WINDOW whole AS (PARTITION BY board_id, grade),
           around AS (PARTITION BY board_id, grade ORDER BY trade_date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
    QUALIFY count(*) OVER whole >= 730
),
phases AS (
    SELECT board_id, grade, phase,
           avg(demand - trend) - avg(avg(demand - trend)) OVER (PARTITION BY board_id, grade) AS seasonal
    FROM days GROUP BY board_id, grade, phase
)
SELECT board_id, grade, trade_date, demand, trend, seasonal, demand - trend - seasonal AS residual
FROM days JOIN phases USING (board_id, grade, phase)
