-- One row per element of fuel_stations in usable stations responses (copies once), typed fields.
WITH d AS (
  SELECT DISTINCT response_id, body FROM api_responses WHERE endpoint = 'stations' AND status_code = 200
), j AS (
  SELECT response_id, CAST(body AS JSON) AS doc FROM d WHERE json_valid(body)
), a AS (
  SELECT response_id, json_extract(doc, '$.fuel_stations') AS arr FROM j
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.fuel_stations') = 'ARRAY'
), e AS (
  SELECT response_id, unnest(json_extract(arr, '$[*]')) AS rec, unnest(generate_series(0, CAST(json_array_length(arr) AS BIGINT) - 1)) AS pos
  FROM a
)
SELECT response_id, CAST(pos AS INTEGER) AS rec_pos, TRY_CAST(rec->>'id' AS BIGINT) AS id,
       rec->>'fuel_type_code' AS fuel_type_code, rec->>'station_name' AS station_name, rec->>'city' AS city,
       rec->>'state' AS state, rec->>'country' AS country, rec->>'access_code' AS access_code,
       rec->>'access_days_time' AS access_days_time, rec->>'updated_at' AS updated_at,
       TRY_CAST(rec->>'ev_level2_evse_num' AS DOUBLE) AS ev_level2_evse_num, rec->>'ev_network' AS ev_network,
       from_json(rec->'ev_connector_types', '["VARCHAR"]') AS ev_connector_types
FROM e
