-- Raw spellings and distinct cleaned names of each product id.
SELECT product_id, count(DISTINCT product_name) AS n_spellings,
       CAST(len(list_sort(list(DISTINCT regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g')))) AS BIGINT) AS n_clean_names,
       list_sort(list(DISTINCT regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g'))) AS clean_names
FROM unit_sales WHERE product_name IS NOT NULL
GROUP BY 1
