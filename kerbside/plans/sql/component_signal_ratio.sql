-- Per model and component: its complaints, those of all other models, and the ratio of their shares with
-- the lower end of its 95 % interval, each other model's complaints counted anew for every row.
WITH p AS (
  SELECT odiNumber, components, upper(regexp_replace(p.productMake, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(p.productModel, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model
  FROM (SELECT odiNumber, components, unnest(products) AS p FROM complaint_feed)
), reports AS (
  SELECT DISTINCT odiNumber, make, model FROM p WHERE make IS NOT NULL AND model IS NOT NULL
), named AS (
  SELECT DISTINCT odiNumber, make, model, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component
  FROM (SELECT *, unnest(string_split(components, ',')) AS piece FROM p WHERE make IS NOT NULL AND model IS NOT NULL)
), counts AS (
  SELECT make, model, component, count(*) AS a,
         (SELECT count(*) FROM reports r WHERE r.make = n.make AND r.model = n.model) AS n,
         (SELECT count(*) FROM named o WHERE o.component = n.component AND (o.make <> n.make OR o.model <> n.model)) AS c,
         (SELECT count(*) FROM reports r WHERE r.make <> n.make OR r.model <> n.model) AS m
  FROM named n WHERE component <> '' GROUP BY make, model, component
)
SELECT make, model, component, a AS complaints, n AS model_complaints, c AS other_complaints,
       CASE WHEN c > 0 THEN a / n / (c / m) END AS ratio,
       CASE WHEN c > 0 THEN a / n / (c / m) * exp(-1.96 * sqrt(1 / a - 1 / n + 1 / c - 1 / m)) END AS ratio_low
FROM counts
