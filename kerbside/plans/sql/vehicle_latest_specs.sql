-- One row per vehicle id: greatest modifiedOn instant (EST = UTC-5, EDT = UTC-4, unreadable
-- lowest), ties to the greatest request_id; modified_utc and the number of fetches.
WITH t AS (
  SELECT *,
         try_strptime(regexp_replace(substr(modifiedOn, 5), ' (EST|EDT) ', ' '), '%b %d %H:%M:%S %Y')
           + to_hours(CASE WHEN contains(modifiedOn, ' EDT ') THEN 4 ELSE 5 END) AS modified_utc
  FROM vehicle_specs
  WHERE TRUE
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_utc DESC NULLS LAST, request_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY id) AS INTEGER) AS fetches
  FROM t
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
