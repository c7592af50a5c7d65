-- Every vehicle named anywhere whose complaints were not asked for since 90 days before the end of 2026.
WITH known AS (
  SELECT upper(regexp_replace(p.productMake, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(p.productModel, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, p.productYear AS model_year
  FROM (SELECT unnest(products) AS p FROM complaint_feed) WHERE p.type = 'VEHICLE'
  UNION SELECT upper(regexp_replace(make, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(model, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, model_year FROM recalls
  UNION SELECT upper(regexp_replace(make, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(model, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, CAST(year AS VARCHAR) FROM vehicle_specs
  UNION SELECT upper(regexp_replace(make, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(model, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, model_year FROM fetch_requests WHERE dataset = 'complaints'
), asked AS (
  SELECT upper(regexp_replace(make, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(model, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model, model_year, max(requested_at) AS last_requested FROM fetch_requests WHERE dataset = 'complaints' GROUP BY ALL
)
SELECT make, model, model_year, last_requested,
       'https://api.nhtsa.gov/complaints/complaintsByVehicle?make=' || replace(url_encode(make), '+', '%20') || '&model=' || replace(url_encode(model), '+', '%20') || '&modelYear=' || replace(url_encode(model_year), '+', '%20') AS url
FROM known LEFT JOIN asked USING (make, model, model_year)
WHERE make IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL
  AND (last_requested IS NULL OR last_requested < TIMESTAMP '2026-10-02')
