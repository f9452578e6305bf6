-- Connected components of product ids linked through shared normalised spellings.
WITH RECURSIVE e AS (
  SELECT DISTINCT product_id AS id,
         nullif(trim(regexp_replace(lower(regexp_replace(product_name, '[^a-zA-Z0-9 ]+', ' ', 'g')), ' +', ' ', 'g')), '') AS name
  FROM unit_sales WHERE product_id IS NOT NULL
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM e a JOIN e b ON a.name = b.name),
reach(src, dst) AS (
  SELECT DISTINCT id, id FROM e
  UNION
  SELECT r.src, l.b FROM reach r JOIN links l ON l.a = r.dst
),
grp AS (SELECT src AS product_id, min(dst) AS group_id FROM reach GROUP BY 1),
sizes AS (SELECT group_id, count(*) AS group_size FROM grp GROUP BY 1),
names AS (SELECT g.group_id, count(DISTINCT e.name) AS n_names FROM grp g JOIN e ON e.id = g.product_id GROUP BY 1)
SELECT g.product_id, g.group_id, s.group_size, coalesce(n.n_names, 0) AS n_names
FROM grp g JOIN sizes s ON s.group_id = g.group_id LEFT JOIN names n ON n.group_id = g.group_id
