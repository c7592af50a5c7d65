-- Per logged request with a response: the answers used until the first without an HTTP error, in the order
-- they came in, and the last of them.
WITH answers AS (
  SELECT *, row_number() OVER w AS attempt,
         coalesce(sum(CASE WHEN status_code BETWEEN 400 AND 599 THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS answered
  FROM (SELECT DISTINCT response_id, request_id, status_code, fetched_at FROM api_responses)
  WINDOW w AS (PARTITION BY request_id ORDER BY fetched_at, response_id)
)
SELECT request_id, CAST(attempt AS INTEGER) AS attempts, response_id, status_code, status_code BETWEEN 400 AND 599 AS failed
FROM answers WHERE answered = 0 AND request_id IN (SELECT request_id FROM fetch_requests)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1
