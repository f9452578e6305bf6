-- Store-days beyond 3 standard deviations in volume, or in mix distance among days of similar volume.
WITH v AS (
  SELECT store_id, CAST(timezone('UTC', sold_at) AS DATE) AS day,
         regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS product_name, units
  FROM unit_sales WHERE store_id IS NOT NULL AND units >= 0 AND sold_at IS NOT NULL
),
dn AS (SELECT store_id, day, product_name, sum(units) AS u FROM v GROUP BY 1, 2, 3),
dt AS (SELECT store_id, day, sum(u) AS units FROM dn GROUP BY 1, 2),
sn AS (
  SELECT store_id, product_name,
         CAST(sum(u) AS DOUBLE) / nullif(CAST(sum(sum(u)) OVER (PARTITION BY store_id) AS DOUBLE), 0) AS s_share
  FROM dn GROUP BY 1, 2
),
grid AS (
  SELECT d.store_id, d.day, d.units, sn.product_name, sn.s_share,
         CAST(x.u AS DOUBLE) / nullif(CAST(d.units AS DOUBLE), 0) AS d_share
  FROM dt d JOIN sn ON sn.store_id = d.store_id
  LEFT JOIN dn x ON x.store_id = d.store_id AND x.day = d.day AND x.product_name IS NOT DISTINCT FROM sn.product_name
),
mix AS (
  SELECT store_id, day, any_value(units) AS units,
         sum(abs(coalesce(d_share, CASE WHEN units = 0 THEN NULL ELSE 0.0 END) - s_share)) AS mix_l1
  FROM grid GROUP BY 1, 2
),
scored AS (
  SELECT *, (units - avg(units) OVER (PARTITION BY store_id)) / nullif(stddev_samp(units) OVER (PARTITION BY store_id), 0) AS z_units,
         (mix_l1 - avg(mix_l1) OVER (PARTITION BY store_id, length(bin(CAST(units AS BIGINT)))))
           / nullif(stddev_samp(mix_l1) OVER (PARTITION BY store_id, length(bin(CAST(units AS BIGINT)))), 0) AS z_mix
  FROM mix
)
SELECT store_id, day, CAST(units AS BIGINT) AS units, z_units, mix_l1, z_mix,
       coalesce(abs(z_units) > 3.0, false) OR coalesce(z_mix > 3.0, false) AS is_anomaly
FROM scored
