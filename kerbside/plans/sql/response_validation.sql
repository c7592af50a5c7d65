-- Status and record count per distinct response: http_error, not_json (not exactly one JSON
-- value), no_records (not an object, or no record array for stations and complaints), ok.
WITH d AS (
  SELECT DISTINCT response_id, request_id, endpoint, status_code, body FROM api_responses
), bad_http AS (
  SELECT response_id, request_id, endpoint, 'http_error' AS status, 0 AS records FROM d WHERE status_code <> 200
), not_json AS (
  SELECT response_id, request_id, endpoint, 'not_json' AS status, 0 AS records
  FROM d WHERE status_code = 200 AND NOT json_valid(body)
), j AS (
  SELECT response_id, request_id, endpoint, CAST(body AS JSON) AS doc FROM d WHERE status_code = 200 AND json_valid(body)
), typed AS (
  SELECT response_id, request_id, endpoint,
         CASE WHEN json_type(doc) <> 'OBJECT' THEN 'no_records'
              WHEN endpoint = 'stations' AND coalesce(json_type(doc, '$.fuel_stations'), '') <> 'ARRAY' THEN 'no_records'
              WHEN endpoint = 'complaints' AND coalesce(json_type(doc, '$.results'), '') <> 'ARRAY' THEN 'no_records'
              ELSE 'ok' END AS status,
         doc
  FROM j
)
SELECT response_id, request_id, endpoint, status, CAST(records AS INTEGER) AS records FROM bad_http
UNION ALL
SELECT response_id, request_id, endpoint, status, CAST(records AS INTEGER) FROM not_json
UNION ALL
SELECT response_id, request_id, endpoint, status,
       CAST(CASE WHEN status <> 'ok' THEN 0
                 WHEN endpoint = 'stations' THEN json_array_length(doc, '$.fuel_stations')
                 WHEN endpoint = 'complaints' THEN json_array_length(doc, '$.results')
                 ELSE 1 END AS INTEGER) AS records
FROM typed
