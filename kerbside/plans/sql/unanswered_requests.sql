-- with: response_validation
-- Logged requests with no row in any feed and no usable response.
SELECT q.request_id, q.dataset, q.requested_at,
       CAST((SELECT count(DISTINCT response_id) FROM api_responses r WHERE r.request_id = q.request_id) AS INTEGER) AS responses
FROM fetch_requests q
WHERE q.request_id NOT IN (SELECT request_id FROM station_feed)
  AND q.request_id NOT IN (SELECT request_id FROM complaint_feed)
  AND q.request_id NOT IN (SELECT request_id FROM vehicle_specs)
  AND q.request_id NOT IN (SELECT request_id FROM response_validation WHERE status = 'ok')
