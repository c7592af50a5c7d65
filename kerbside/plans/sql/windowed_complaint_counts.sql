-- Distinct complaints per filing week (Monday) and component, leaving out rows whose filing date
-- is more than 120 days before the greatest filing date among rows landed strictly earlier.
WITH r AS (
  SELECT odiNumber, components, ingested_at, CASE WHEN regexp_full_match(dateComplaintFiled, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(dateComplaintFiled, 4) <> '0000' THEN CAST(try_strptime(dateComplaintFiled, '%m/%d/%Y') AS DATE) END AS filed FROM complaint_feed
), v AS (
  SELECT * FROM r WHERE filed IS NOT NULL
), m AS (
  SELECT ingested_at, max(filed) AS mx FROM v GROUP BY ingested_at
), p AS (
  SELECT ingested_at, max(mx) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM m
), k AS (
  SELECT v.* FROM v JOIN p USING (ingested_at) WHERE p.before IS NULL OR date_diff('day', v.filed, p.before) <= 120
), pieces AS (
  SELECT DISTINCT CAST(date_trunc('week', filed) AS DATE) AS week_start, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component, odiNumber
  FROM (SELECT *, unnest(string_split(components, ',')) AS piece FROM k WHERE components IS NOT NULL)
)
SELECT week_start, component, count(*) AS complaints FROM pieces WHERE component <> '' GROUP BY ALL
