-- with: complaint_master_merge
-- Per normalized make and model among each master complaint's products: distinct complaints and
-- crash, fire, injury and death totals, each complaint counted once.
WITH p AS (
  SELECT DISTINCT odiNumber, upper(regexp_replace(q.productMake, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS productMake, upper(regexp_replace(q.productModel, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS productModel,
         crash, fire, numberOfInjuries, numberOfDeaths
  FROM (SELECT *, unnest(products) AS q FROM complaint_master_merge)
  WHERE q.productMake IS NOT NULL AND q.productModel IS NOT NULL
)
SELECT productMake, productModel, count(*) AS complaints, count(*) FILTER (WHERE crash) AS crashes,
       count(*) FILTER (WHERE fire) AS fires, CAST(coalesce(sum(numberOfInjuries), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum(numberOfDeaths), 0) AS BIGINT) AS deaths
FROM p GROUP BY ALL
