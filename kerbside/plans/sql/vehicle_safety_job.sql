-- with: complaint_master_merge, vehicle_latest_specs
-- Per vehicle named in a complaint, a recall or a current fuel-economy record: what each source says of it.
WITH c AS (
  SELECT DISTINCT odiNumber, upper(regexp_replace(p.productMake, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(p.productModel, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, p.productYear AS model_year
  FROM (SELECT odiNumber, unnest(products) AS p FROM complaint_feed) WHERE p.type = 'VEHICLE'
), r AS (
  SELECT upper(regexp_replace(make, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(model, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, model_year, campaign_number, component FROM recalls
), v AS (
  SELECT upper(regexp_replace(make, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(model, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, CAST(year AS VARCHAR) AS model_year FROM vehicle_latest_specs
), m AS (
  SELECT c.*, crash, fire, numberOfInjuries, numberOfDeaths, components FROM c JOIN complaint_master_merge USING (odiNumber)
), named AS (
  SELECT DISTINCT make, model, model_year, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component
  FROM (SELECT *, unnest(string_split(components, ',')) AS piece FROM m)
), recalled AS (
  SELECT DISTINCT make, model, model_year, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component
  FROM (SELECT *, unnest(string_split(component, ',')) AS piece FROM r)
), harm AS (
  SELECT make, model, model_year, count(*) AS complaints, count(*) FILTER (crash) AS crashes, count(*) FILTER (fire) AS fires,
         sum(numberOfInjuries) AS injuries, sum(numberOfDeaths) AS deaths FROM m GROUP BY ALL
), campaigns AS (
  SELECT make, model, model_year, count(DISTINCT campaign_number) AS campaigns FROM r GROUP BY ALL
), unrecalled AS (
  SELECT make, model, model_year, count(*) AS unrecalled_components
  FROM (SELECT * FROM named WHERE component <> '' EXCEPT SELECT * FROM recalled) GROUP BY ALL
), variants AS (
  SELECT make, model, model_year, count(*) AS spec_variants FROM v GROUP BY ALL
)
SELECT make, model, model_year, coalesce(complaints, 0) AS complaints, coalesce(crashes, 0) AS crashes, coalesce(fires, 0) AS fires,
       CAST(coalesce(injuries, 0) AS BIGINT) AS injuries, CAST(coalesce(deaths, 0) AS BIGINT) AS deaths, coalesce(campaigns, 0) AS campaigns,
       coalesce(unrecalled_components, 0) AS unrecalled_components, coalesce(spec_variants, 0) AS spec_variants
FROM harm FULL JOIN campaigns USING (make, model, model_year) FULL JOIN unrecalled USING (make, model, model_year)
FULL JOIN variants USING (make, model, model_year)
WHERE make IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL
