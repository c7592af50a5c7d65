-- with: vehicle_latest_specs
-- Per normalized make, model and year present among complaint products and current vehicle records:
-- distinct complaints, distinct vehicle ids and their mean combined mpg.
WITH c AS (
  SELECT upper(regexp_replace(p.productMake, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(p.productModel, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, p.productYear AS year,
         count(DISTINCT odiNumber) AS complaints
  FROM (SELECT odiNumber, unnest(products) AS p FROM complaint_feed)
  WHERE p.productMake IS NOT NULL AND p.productModel IS NOT NULL
  GROUP BY ALL
), v AS (
  SELECT upper(regexp_replace(make, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(model, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, CAST(year AS VARCHAR) AS year,
         count(DISTINCT id) AS spec_variants, avg(comb08) AS avg_comb08
  FROM vehicle_latest_specs GROUP BY ALL
)
SELECT make, model, year, complaints, spec_variants, avg_comb08 FROM c JOIN v USING (make, model, year)
