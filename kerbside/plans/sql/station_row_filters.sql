-- Rows with state and access code, a non-null city holding no Unicode decimal digit, and fuel ELEC.
SELECT id, request_id, page, rec_pos, city, state, access_code
FROM station_feed
WHERE state IS NOT NULL AND access_code IS NOT NULL AND city IS NOT NULL
  AND NOT regexp_matches(city, '\p{Nd}') AND fuel_type_code = 'ELEC'
