-- Top three components by distinct complaints per normalized make and model (ties by name).
WITH r AS (
  SELECT odiNumber, upper(regexp_replace(p.productMake, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS productMake, upper(regexp_replace(p.productModel, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS productModel, components
  FROM (SELECT odiNumber, components, unnest(products) AS p FROM complaint_feed)
  WHERE p.productMake IS NOT NULL AND p.productModel IS NOT NULL AND components IS NOT NULL
), pieces AS (
  SELECT DISTINCT odiNumber, productMake, productModel, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component
  FROM (SELECT *, unnest(string_split(components, ',')) AS piece FROM r)
), c AS (
  SELECT productMake, productModel, component, count(*) AS complaints FROM pieces WHERE component <> '' GROUP BY ALL
)
SELECT productMake, productModel, CAST(rank AS INTEGER) AS rank, component, complaints FROM (
  SELECT *, row_number() OVER (PARTITION BY productMake, productModel ORDER BY complaints DESC, component) AS rank FROM c
) WHERE rank <= 3
