-- The transactions themselves: writing them as TSV and reading them back changes nothing.
SELECT * FROM unit_sales
