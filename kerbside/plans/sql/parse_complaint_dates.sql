-- Both complaint dates parsed as month/day/year (1-2 digit month and day, 4-digit year, a real
-- calendar date); invalid is true when a present text is not such a date.
WITH parsed AS (
  SELECT odiNumber, request_id, ingested_at, dateOfIncident AS inc_text, dateComplaintFiled AS filed_text,
         CASE WHEN regexp_full_match(dateOfIncident, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND right(dateOfIncident, 4) <> '0000'
              THEN CAST(try_strptime(dateOfIncident, '%m/%d/%Y') AS DATE) END AS dateOfIncident,
         CASE WHEN regexp_full_match(dateComplaintFiled, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND right(dateComplaintFiled, 4) <> '0000'
              THEN CAST(try_strptime(dateComplaintFiled, '%m/%d/%Y') AS DATE) END AS dateComplaintFiled
  FROM complaint_feed
)
SELECT odiNumber, request_id, ingested_at, dateOfIncident, dateComplaintFiled,
       (inc_text IS NOT NULL AND dateOfIncident IS NULL)
         OR (filed_text IS NOT NULL AND dateComplaintFiled IS NULL) AS invalid
FROM parsed
