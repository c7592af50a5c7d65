-- The complaint counts with no make and model filter: every product of every valid row.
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
), pieces AS (
  SELECT manufacturer, p.productMake AS productMake, p.productModel AS productModel, p.productYear AS productYear,
         regexp_replace(unnest(string_split(components, ',')), '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS components
  FROM prod WHERE components IS NOT NULL
)
SELECT manufacturer, productMake, productModel, productYear, components,
       count(*) AS numComplaints, current_date AS dateExtraction
FROM pieces
WHERE manufacturer IS NOT NULL AND productMake IS NOT NULL AND productModel IS NOT NULL
  AND productYear IS NOT NULL AND components IS NOT NULL
GROUP BY ALL
