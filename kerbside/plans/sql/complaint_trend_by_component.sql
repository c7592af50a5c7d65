-- Distinct complaints per filing month and component, for complaints any of whose rows list make
-- VANTOR and model RIDGEBACK exactly.
WITH members AS (
  SELECT DISTINCT odiNumber FROM (SELECT odiNumber, unnest(products) AS p FROM complaint_feed)
  WHERE p.productMake = 'VANTOR' AND p.productModel = 'RIDGEBACK'
), r AS (
  SELECT odiNumber, CAST(date_trunc('month', CASE WHEN regexp_full_match(dateComplaintFiled, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(dateComplaintFiled, 4) <> '0000' THEN CAST(try_strptime(dateComplaintFiled, '%m/%d/%Y') AS DATE) END) AS DATE) AS filed_month, components
  FROM complaint_feed WHERE odiNumber IN (SELECT odiNumber FROM members) AND components IS NOT NULL
), pieces AS (
  SELECT DISTINCT odiNumber, filed_month, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component
  FROM (SELECT *, unnest(string_split(components, ',')) AS piece FROM r) WHERE filed_month IS NOT NULL
)
SELECT filed_month, component, count(*) AS complaints FROM pieces WHERE component <> '' GROUP BY ALL
