"""shelfmix: retail product-mix (sales profile) analytics on Spark.

Every job is a lazy Spark plan over a transactions DataFrame with the columns
store_id, product_id, product_name, units (price and sold_at where a job needs
them). A product's sales profile is its share of its store's valid units, so
stores of different sizes can be compared.
"""

__version__ = "0.1.0"
