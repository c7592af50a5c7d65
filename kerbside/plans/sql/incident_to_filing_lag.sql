-- Per component, over each complaint's earliest landed row with both dates valid: records, mean,
-- exact median and greatest lag in days from incident to filing.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY odiNumber ORDER BY ingested_at, request_id) AS rn FROM complaint_feed
  ) WHERE rn = 1
), rec AS (
  SELECT odiNumber, components, date_diff('day', CASE WHEN regexp_full_match(dateOfIncident, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(dateOfIncident, 4) <> '0000' THEN CAST(try_strptime(dateOfIncident, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(dateComplaintFiled, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(dateComplaintFiled, 4) <> '0000' THEN CAST(try_strptime(dateComplaintFiled, '%m/%d/%Y') AS DATE) END) AS lag
  FROM firsts WHERE components IS NOT NULL
), pieces AS (
  SELECT DISTINCT odiNumber, lag, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component
  FROM (SELECT *, unnest(string_split(components, ',')) AS piece FROM rec) WHERE lag IS NOT NULL
)
SELECT component, count(*) AS complaints, avg(lag) AS avg_lag_days, quantile_cont(lag, 0.5) AS median_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM pieces WHERE component <> '' GROUP BY ALL
