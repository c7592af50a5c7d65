-- Per month of each complaint's first landing: complaints, and those filed more than 365 days
-- before the date of that first landing.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY odiNumber ORDER BY ingested_at, request_id) AS rn FROM complaint_feed
  ) WHERE rn = 1
), r AS (
  SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month,
         coalesce(date_diff('day', CASE WHEN regexp_full_match(dateComplaintFiled, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(dateComplaintFiled, 4) <> '0000' THEN CAST(try_strptime(dateComplaintFiled, '%m/%d/%Y') AS DATE) END, CAST(ingested_at AS DATE)) > 365, false) AS late
  FROM firsts
)
SELECT month, count(*) AS complaints, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM r GROUP BY month
