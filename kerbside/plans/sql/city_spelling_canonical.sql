-- Per state and raw city text: the canonical spelling of its key (most rows, ties to the least in
-- binary order) among the NFC-trimmed-collapsed spellings.
WITH raw AS (
  SELECT state, city AS raw_city, count(*) AS rows FROM station_feed
  WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY ALL
), t AS (
  SELECT *, trim(regexp_replace(nfc_normalize(raw_city), '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')) AS tidy
  FROM raw
), k AS (
  SELECT *, lower(tidy) AS key FROM t
), s AS (
  SELECT state, key, tidy, sum(rows) AS n FROM k GROUP BY ALL
), c AS (
  SELECT state, key, tidy AS canonical FROM (
    SELECT *, row_number() OVER (PARTITION BY state, key ORDER BY n DESC, tidy) AS rn FROM s
  ) WHERE rn = 1
)
SELECT k.state, k.raw_city, c.canonical, k.rows
FROM k JOIN c USING (state, key)
