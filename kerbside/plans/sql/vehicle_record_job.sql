-- One vehicle record per usable fuel-economy JSON object response (copies once); numbers as text
-- or JSON numbers, whole numbers only; emissions id and score of the record or its first element.
WITH d AS (
  SELECT DISTINCT response_id, request_id, fetched_at, body FROM api_responses WHERE endpoint = 'vehicle' AND status_code = 200
), j AS (
  SELECT response_id, request_id, fetched_at, CAST(body AS JSON) AS doc FROM d WHERE json_valid(body)
), o AS (
  SELECT * FROM j WHERE json_type(doc) = 'OBJECT'
)
SELECT response_id, request_id, fetched_at,
       CASE WHEN regexp_full_match(trim((doc->>'id')), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim((doc->>'id')), '\.0*$', '') AS BIGINT) END AS vehicle_id, CASE WHEN regexp_full_match(trim((doc->>'year')), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim((doc->>'year')), '\.0*$', '') AS INTEGER) END AS year,
       doc->>'make' AS make, doc->>'model' AS model, doc->>'atvType' AS atvType, doc->>'fuelType' AS fuelType,
       CASE WHEN regexp_full_match(trim((doc->>'city08')), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim((doc->>'city08')), '\.0*$', '') AS INTEGER) END AS city08, CASE WHEN regexp_full_match(trim((doc->>'highway08')), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim((doc->>'highway08')), '\.0*$', '') AS INTEGER) END AS highway08,
       CASE WHEN regexp_full_match(trim((doc->>'range')), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim((doc->>'range')), '\.0*$', '') AS INTEGER) END AS range,
       coalesce(doc->>'$.emissionsList.emissionsInfo[0].efid', doc->>'$.emissionsList.emissionsInfo.efid') AS emissions_efid,
       coalesce(doc->>'$.emissionsList.emissionsInfo[0].score', doc->>'$.emissionsList.emissionsInfo.score') AS emissions_score
FROM o
