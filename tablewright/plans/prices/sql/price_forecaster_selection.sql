-- uses: price_forecast_input
WITH history AS (
    SELECT *, abs(demand - lag(demand) OVER (PARTITION BY board_id, grade, preparation ORDER BY trade_date)) AS step
    FROM (SELECT *, unnest(['filled', 'raw']) AS preparation FROM price_forecast_input)
    WHERE split = 'train' AND NOT (imputed AND preparation = 'raw')
),
scored AS (
    SELECT board_id, grade, preparation, t.demand AS actual, avg(step) AS naive,
           unnest(['last', 'weekday', 'mean']) AS method,
           unnest([arg_max(h.demand, h.trade_date),
                   arg_max(h.demand, h.trade_date) FILTER (isodow(h.trade_date) = isodow(t.trade_date)),
                   avg(h.demand)]) - t.demand AS error
    FROM price_forecast_input t JOIN history h USING (board_id, grade)
    WHERE t.split = 'test' AND NOT t.imputed
    GROUP BY board_id, grade, preparation, t.trade_date, t.demand
),
metrics AS (
    SELECT board_id, grade, preparation, method, count(*) AS n_days,
           sum(abs(error)) / nullif(sum(abs(actual)), 0) AS wape, sqrt(avg(error * error)) AS rmse,
           avg(abs(error)) / nullif(max(naive), 0) AS mase, avg(abs(error / nullif(actual, 0))) AS mape
    FROM scored WHERE error IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY board_id, grade ORDER BY round(rmse, 6), round(mape, 6) NULLS LAST, preparation, method)::INT AS rank
FROM metrics
