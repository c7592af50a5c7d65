-- Weeks (Monday start) whose distinct complaints for a normalized make, model and component are at
-- least 3 and above mean + 3 population sd of the 8 weeks before, over a gap-free weekly series.
WITH r AS (
  SELECT odiNumber, upper(regexp_replace(p.productMake, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS productMake, upper(regexp_replace(p.productModel, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS productModel,
         components, CAST(date_trunc('week', CASE WHEN regexp_full_match(dateComplaintFiled, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND right(dateComplaintFiled, 4) <> '0000' THEN CAST(try_strptime(dateComplaintFiled, '%m/%d/%Y') AS DATE) END) AS DATE) AS week_start
  FROM (SELECT odiNumber, components, dateComplaintFiled, unnest(products) AS p FROM complaint_feed)
  WHERE p.productMake IS NOT NULL AND p.productModel IS NOT NULL AND components IS NOT NULL
), pieces AS (
  SELECT DISTINCT odiNumber, productMake, productModel, regexp_replace(piece, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS component, week_start
  FROM (SELECT *, unnest(string_split(components, ',')) AS piece FROM r) WHERE week_start IS NOT NULL
), weekly AS (
  SELECT productMake, productModel, component, week_start, count(*) AS complaints
  FROM pieces WHERE component <> '' GROUP BY ALL
), spans AS (
  SELECT productMake, productModel, component, min(week_start) AS f, max(week_start) AS l FROM weekly GROUP BY ALL
), series AS (
  SELECT productMake, productModel, component, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM spans
), full_series AS (
  SELECT s.*, coalesce(w.complaints, 0) AS complaints
  FROM series s LEFT JOIN weekly w USING (productMake, productModel, component, week_start)
), scored AS (
  SELECT *, count(*) OVER win AS n, avg(complaints) OVER win AS baseline_mean, stddev_pop(complaints) OVER win AS baseline_sd,
         8 * complaints - sum(complaints) OVER win AS above, 8 * sum(complaints * complaints) OVER win - pow(sum(complaints) OVER win, 2) AS spread
  FROM full_series
  WINDOW win AS (PARTITION BY productMake, productModel, component ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT productMake, productModel, component, week_start, complaints, baseline_mean, baseline_sd
FROM scored WHERE n = 8 AND complaints >= 3 AND above > 0 AND above * above > 9 * spread
