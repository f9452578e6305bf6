-- Every raw spelling, its cleaned name, whether it was already clean, and its rows.
SELECT product_name,
       regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g') AS clean_name,
       regexp_full_match(product_name, '[a-zA-Z0-9 ]+') AS is_clean,
       count(*) AS n_rows
FROM unit_sales WHERE product_name IS NOT NULL
GROUP BY 1
