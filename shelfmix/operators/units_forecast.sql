-- Next week's valid units per store and product id: mean of all finished weeks, halved in weight every 4 weeks.
WITH v AS (
  SELECT store_id, product_id, units, CAST(timezone('UTC', sold_at) AS DATE) AS day
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 AND sold_at IS NOT NULL
),
l AS (SELECT max(day) AS last_day, CAST(date_trunc('week', max(day) + 1) AS DATE) AS unfinished FROM v),
w AS (SELECT store_id, product_id, CAST(date_trunc('week', day) AS DATE) AS week, sum(units) AS units FROM v GROUP BY 1, 2, 3),
a AS (SELECT w.*, l.*, (l.unfinished - w.week) / 7 - 1 AS age FROM w, l)
SELECT store_id, product_id, CAST(date_trunc('week', max(last_day)) AS DATE) + 7 AS forecast_week,
       coalesce(sum(CASE WHEN age >= 0 THEN units * pow(0.5, age / 4.0) END)
                  / ((1 - pow(0.5, (max(CASE WHEN age >= 0 THEN age END) + 1) / 4.0)) / (1 - pow(0.5, 0.25))),
                max(CASE WHEN age < 0 THEN units * 7.0 / (last_day - unfinished + 1) END)) AS forecast_units,
       CAST(count(*) AS INTEGER) AS weeks_with_sales
FROM a GROUP BY 1, 2
