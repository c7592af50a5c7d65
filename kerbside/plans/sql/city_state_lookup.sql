-- with: distinct_station_rows
-- Per exact city value (null is one value): state of its first distinct record, and records.
SELECT city, max(CASE WHEN rn = 1 THEN state END) AS state, count(*) AS records
FROM (
  SELECT city, state, row_number() OVER (PARTITION BY city ORDER BY request_id, page, rec_pos) AS rn
  FROM distinct_station_rows
)
GROUP BY city
