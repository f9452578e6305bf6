-- The transactions table after loading: every unit_sales row plus every ingested drop row.
WITH lines AS (
  SELECT drop_file, received_at, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM sales_drops
),
deliveries AS (
  SELECT drop_file, received_at,
         any_value(string_split(text, chr(9))) FILTER (WHERE line_no = 1) AS header,
         CAST(count(*) AS INTEGER) AS n_lines,
         bool_or(ends_with(line, chr(13))) AS has_crlf,
         row_number() OVER (PARTITION BY drop_file ORDER BY received_at) = 1 AS loaded
  FROM lines GROUP BY 1, 2
),
data AS (
  SELECT l.drop_file, l.received_at, l.line_no, l.line, d.header, d.loaded,
         string_split(l.text, chr(9)) AS fields
  FROM lines l JOIN deliveries d ON d.drop_file = l.drop_file AND d.received_at = l.received_at
  WHERE l.line_no > 1 AND l.text <> '' AND NOT starts_with(l.text, '#')
),
f AS (
  SELECT *,
         fields[list_position(header, 'store_id')] AS f_store,
         fields[list_position(header, 'product_id')] AS f_product,
         fields[list_position(header, 'product_name')] AS f_name,
         fields[list_position(header, 'units')] AS f_units,
         fields[list_position(header, 'price')] AS f_price,
         fields[list_position(header, 'sold_at')] AS f_sold
  FROM data
),
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(f_sold, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN timezone('UTC', try_strptime(f_sold, '%Y-%m-%d %H:%M:%S'))
              WHEN regexp_full_match(f_sold, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN timezone('UTC', try_strptime(f_sold, '%Y-%m-%dT%H:%M:%SZ')) END AS ts
  FROM f
),
c AS (
  SELECT *,
         CASE WHEN NOT coalesce(len(fields) = len(header), false) THEN 'field_count'
              WHEN NOT coalesce(regexp_full_match(f_store, '[0-9]+') AND TRY_CAST(f_store AS BIGINT) IS NOT NULL, false) THEN 'store_id'
              WHEN NOT coalesce(regexp_full_match(f_product, '[0-9]+') AND TRY_CAST(f_product AS BIGINT) IS NOT NULL, false) THEN 'product_id'
              WHEN NOT coalesce(f_units = '' OR (regexp_full_match(f_units, '-?[0-9]+') AND TRY_CAST(f_units AS BIGINT) IS NOT NULL), false) THEN 'units'
              WHEN NOT coalesce(f_price IS NULL OR f_price = '' OR regexp_full_match(f_price, '[0-9]+(\.[0-9]+)?'), false) THEN 'price'
              WHEN NOT coalesce(f_sold = '' OR ts IS NOT NULL, false) THEN 'sold_at'
         END AS reason
  FROM t
),
ingested AS (
SELECT drop_file, line_no, TRY_CAST(f_store AS BIGINT) AS store_id, TRY_CAST(f_product AS BIGINT) AS product_id,
       nullif(f_name, '') AS product_name, TRY_CAST(nullif(f_units, '') AS BIGINT) AS units,
       TRY_CAST(nullif(f_price, '') AS DOUBLE) AS price, ts AS sold_at
FROM c WHERE loaded AND reason IS NULL
)
SELECT store_id, product_id, product_name, units, price, sold_at FROM unit_sales
UNION ALL
SELECT store_id, product_id, product_name, units, price, sold_at FROM ingested
