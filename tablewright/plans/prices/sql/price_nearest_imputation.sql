-- uses: price_forecast_input
WITH neighbours AS (
    SELECT g.*, k.demand AS price, abs(k.trade_date - g.trade_date) AS distance
    FROM price_forecast_input g
    LEFT JOIN price_forecast_input k ON k.board_id = g.board_id AND k.grade = g.grade AND NOT k.imputed
    WHERE g.imputed
    QUALIFY row_number() OVER (PARTITION BY g.board_id, g.grade, g.trade_date ORDER BY distance, k.trade_date) <= 20
)
SELECT board_id, grade, trade_date, count(price)::INT AS n_neighbours,
       sum(price / distance) / sum(1 / distance) AS nearest_fill, demand AS carried_fill
FROM neighbours GROUP BY ALL
