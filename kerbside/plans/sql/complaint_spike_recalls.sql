-- with: complaint_spike_detection
-- Every spike with the latest recall of its vehicle and component before its week and the first one since.
WITH r AS (
  SELECT upper(regexp_replace(make, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS make, upper(regexp_replace(model, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS model,
         regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS piece, reported
  FROM (SELECT make, model, unnest(string_split(component, ',')) AS piece, CASE WHEN regexp_full_match(report_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(report_date, 4) <> '0000' THEN CAST(try_strptime(report_date, '%m/%d/%Y') AS DATE) END AS reported FROM recalls)
), found AS (
  SELECT s.productMake, s.productModel, s.component, s.week_start, s.complaints,
         max(CASE WHEN reported < s.week_start THEN reported END) AS last_recall,
         min(CASE WHEN reported >= s.week_start THEN reported END) AS next_recall
  FROM complaint_spike_detection s
  LEFT JOIN r ON r.make = s.productMake AND r.model = s.productModel AND r.piece = s.component
  GROUP BY ALL
)
SELECT *, date_diff('day', week_start, next_recall) AS days_to_recall FROM found
