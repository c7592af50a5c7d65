-- Distinct complaints per normalized make and model, product year and non-empty component piece,
-- over every product of every row (null make or model skipped).
WITH r AS (
  SELECT odiNumber, upper(regexp_replace(p.productMake, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS productMake, upper(regexp_replace(p.productModel, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS productModel,
         p.productYear AS productYear, components
  FROM (SELECT odiNumber, components, unnest(products) AS p FROM complaint_feed)
  WHERE p.productMake IS NOT NULL AND p.productModel IS NOT NULL AND components IS NOT NULL
), pieces AS (
  SELECT DISTINCT odiNumber, productMake, productModel, productYear, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component
  FROM (SELECT *, unnest(string_split(components, ',')) AS piece FROM r)
)
SELECT productMake, productModel, productYear, component, count(*) AS complaints
FROM pieces WHERE component <> '' GROUP BY ALL
