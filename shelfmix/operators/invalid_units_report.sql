-- Per store: rows, negative, null and zero units, negative total and invalid ratio.
SELECT store_id, count(*) AS n_rows,
       count(*) FILTER (WHERE units < 0) AS n_negative,
       count(*) FILTER (WHERE units IS NULL) AS n_null,
       count(*) FILTER (WHERE units = 0) AS n_zero,
       CAST(coalesce(sum(units) FILTER (WHERE units < 0), 0) AS BIGINT) AS negative_units,
       CAST(count(*) FILTER (WHERE units < 0) + count(*) FILTER (WHERE units IS NULL) AS DOUBLE) / count(*) AS invalid_ratio
FROM unit_sales GROUP BY 1
