-- One row per comma-separated piece of components (empty pieces kept), stripped of Unicode
-- white space at both ends, with its 0-based position.
WITH pieces AS (
  SELECT odiNumber, request_id, ingested_at,
         unnest(string_split(components, ',')) AS piece,
         unnest(generate_series(0, len(string_split(components, ',')) - 1)) AS pos
  FROM complaint_feed
  WHERE components IS NOT NULL
)
SELECT odiNumber, request_id, ingested_at, CAST(pos AS INTEGER) AS pos,
       regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component
FROM pieces
