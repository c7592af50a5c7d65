-- with: distinct_station_rows
-- City keys (NFC, trimmed, white space collapsed, case folded) whose distinct records name two or
-- more states, with the most frequent state (ties alphabetical) and its share.
WITH k AS (
  SELECT lower(trim(regexp_replace(nfc_normalize(city), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'))) AS city_key, state
  FROM distinct_station_rows WHERE city IS NOT NULL AND state IS NOT NULL
), c AS (
  SELECT city_key, state, count(*) AS n FROM k GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY n DESC, state) AS rn,
         count(*) OVER (PARTITION BY city_key) AS states, sum(n) OVER (PARTITION BY city_key) AS records
  FROM c
)
SELECT city_key, CAST(states AS INTEGER) AS states, state AS top_state, n / records AS top_share, CAST(records AS BIGINT) AS records
FROM r WHERE rn = 1 AND states >= 2
