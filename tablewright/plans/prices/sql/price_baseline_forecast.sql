-- uses: price_forecast_input
WITH history AS (SELECT * FROM price_forecast_input WHERE split = 'train' AND demand IS NOT NULL),
steps AS (
    SELECT board_id, grade, max(a.trade_date) AS last_day, unnest(range(1, 501))::INT AS horizon,
           quantile_cont(a.demand - b.demand, 0.1) AS q10, quantile_cont(a.demand - b.demand, 0.9) AS q90
    FROM history a JOIN history b USING (board_id, grade)
    WHERE b.trade_date = a.trade_date - 7 GROUP BY board_id, grade
)
SELECT s.board_id, s.grade, last_day + horizon AS forecast_date, horizon,
       demand + least(q10, 0) * sqrt(weeks) AS p10, demand AS p50, demand + greatest(q90, 0) * sqrt(weeks) AS p90
FROM (SELECT *, ceil(horizon / 7)::INT AS weeks FROM steps) s
JOIN history h ON h.board_id = s.board_id AND h.grade = s.grade AND h.trade_date = last_day + horizon - 7 * weeks
