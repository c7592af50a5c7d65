-- Per table and request_id: rows, distinct full rows and copies.
WITH s AS (SELECT request_id, count(*) AS n FROM station_feed GROUP BY ALL),
     c AS (SELECT request_id, count(*) AS n FROM complaint_feed GROUP BY ALL)
SELECT 'station_feed' AS table_name, request_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS copies
FROM (SELECT *, count(*) AS n FROM station_feed GROUP BY ALL) GROUP BY request_id
UNION ALL
SELECT 'complaint_feed', request_id, CAST(sum(n) AS BIGINT), count(*), CAST(sum(n) - count(*) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM complaint_feed GROUP BY ALL) GROUP BY request_id
