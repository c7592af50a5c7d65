-- One row per valid landed complaint row, matching product (make VANTOR, model RIDGEBACK, exact)
-- and comma-separated component piece (empty pieces kept, Unicode white space stripped).
-- Rows whose date text is present but not a real month/day/year date are left out.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(dateOfIncident, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(dateOfIncident, 4) <> '0000'
              THEN CAST(try_strptime(dateOfIncident, '%m/%d/%Y') AS DATE) END AS inc_date,
         CASE WHEN regexp_full_match(dateComplaintFiled, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(dateComplaintFiled, 4) <> '0000'
              THEN CAST(try_strptime(dateComplaintFiled, '%m/%d/%Y') AS DATE) END AS filed_date
  FROM complaint_feed
), valid AS (
  SELECT * FROM parsed
  WHERE NOT ((dateOfIncident IS NOT NULL AND inc_date IS NULL) OR (dateComplaintFiled IS NOT NULL AND filed_date IS NULL))
), prod AS (
  SELECT *, unnest(CASE WHEN products IS NULL OR len(products) = 0 THEN [NULL] ELSE products END) AS p
  FROM valid
), kept AS (
  SELECT *, unnest(string_split(components, ',')) AS piece
  FROM prod
  WHERE components IS NOT NULL AND p.productMake = 'VANTOR' AND p.productModel = 'RIDGEBACK'
)
SELECT odiNumber, request_id, manufacturer, crash, fire, numberOfInjuries, numberOfDeaths,
       inc_date AS dateOfIncident, filed_date AS dateComplaintFiled, vin,
       regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS components,
       summary, p.type AS type, p.productYear AS productYear, p.productMake AS productMake,
       p.productModel AS productModel, ingested_at
FROM kept
