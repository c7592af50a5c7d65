-- Per component: distinct complaints filed after a recall of the same vehicle, model year and component,
-- and the distinct campaigns they follow, from all pairs of rows.
WITH r AS (
  SELECT upper(regexp_replace(make, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(model, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model,
         model_year, campaign_number, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component, reported
  FROM (SELECT *, unnest(string_split(component, ',')) AS piece, CASE WHEN regexp_full_match(report_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(report_date, 4) <> '0000' THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END AS reported FROM recalls)
), c AS (
  SELECT odiNumber, upper(regexp_replace(p.productMake, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(p.productModel, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model,
         p.productYear AS model_year, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component, filed
  FROM (SELECT *, unnest(string_split(components, ',')) AS piece
        FROM (SELECT odiNumber, components, unnest(products) AS p, CASE WHEN regexp_full_match(dateComplaintFiled, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(dateComplaintFiled, 4) <> '0000' THEN CAST(try_strptime(dateComplaintFiled, '%m/%d/%Y') AS DATE) END AS filed FROM complaint_feed))
)
SELECT component, count(DISTINCT odiNumber) AS complaints, count(DISTINCT campaign_number) AS campaigns
FROM c JOIN r USING (make, model, model_year, component) WHERE filed > reported AND component <> '' GROUP BY ALL
