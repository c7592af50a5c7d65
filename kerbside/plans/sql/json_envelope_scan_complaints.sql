-- One row per element of results in usable complaints responses (copies once), typed fields.
WITH d AS (
  SELECT DISTINCT response_id, body FROM api_responses WHERE endpoint = 'complaints' AND status_code = 200
), j AS (
  SELECT response_id, CAST(body AS JSON) AS doc FROM d WHERE json_valid(body)
), a AS (
  SELECT response_id, json_extract(doc, '$.results') AS arr FROM j
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
), e AS (
  SELECT response_id, unnest(json_extract(arr, '$[*]')) AS rec, unnest(generate_series(0, CAST(json_array_length(arr) AS BIGINT) - 1)) AS pos
  FROM a
)
SELECT response_id, CAST(pos AS INTEGER) AS rec_pos, TRY_CAST(rec->>'odiNumber' AS BIGINT) AS odiNumber,
       rec->>'manufacturer' AS manufacturer, TRY_CAST(rec->>'crash' AS BOOLEAN) AS crash,
       TRY_CAST(rec->>'fire' AS BOOLEAN) AS fire, TRY_CAST(rec->>'numberOfInjuries' AS INTEGER) AS numberOfInjuries,
       TRY_CAST(rec->>'numberOfDeaths' AS INTEGER) AS numberOfDeaths, rec->>'dateOfIncident' AS dateOfIncident,
       rec->>'dateComplaintFiled' AS dateComplaintFiled, rec->>'vin' AS vin, rec->>'components' AS components,
       rec->>'summary' AS summary,
       from_json(rec->'products', '[{"type":"VARCHAR","productYear":"VARCHAR","productMake":"VARCHAR","productModel":"VARCHAR","manufacturer":"VARCHAR","size":"VARCHAR"}]') AS products
FROM e
