-- with: response_validation
-- Per logged request: distinct responses, status of the latest (ties to greatest response_id),
-- whether any was usable, and the fetch span.
WITH r AS (
  SELECT DISTINCT response_id, request_id, status_code, fetched_at FROM api_responses
), a AS (
  SELECT request_id, count(*) AS attempts, arg_max(status_code, (fetched_at, response_id)) AS last_status,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM r GROUP BY request_id
), u AS (
  SELECT request_id, bool_or(status = 'ok') AS usable FROM response_validation GROUP BY request_id
)
SELECT q.request_id, q.dataset, CAST(coalesce(a.attempts, 0) AS INTEGER) AS attempts, a.last_status,
       coalesce(u.usable, false) AS usable, a.first_fetched_at, a.last_fetched_at
FROM fetch_requests q LEFT JOIN a USING (request_id) LEFT JOIN u USING (request_id)
