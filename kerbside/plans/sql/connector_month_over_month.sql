-- with: stations_job_backfill
-- Per month M after the first and key present in M or the latest earlier month P: counts at P and
-- M (0 when absent) and their change.
WITH c AS (
  SELECT CAST(date_trunc('month', monthYearHistory) AS DATE) AS month, fuel_type_code, country, state, city,
         ev_connector_types, numDifConnectors AS n
  FROM stations_job_backfill
), m AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS prev_month FROM (SELECT DISTINCT month FROM c)
), pairs AS (
  SELECT month, prev_month FROM m WHERE prev_month IS NOT NULL
), cur AS (
  SELECT c.* FROM c JOIN pairs USING (month)
), prv AS (
  SELECT p.month, c.fuel_type_code, c.country, c.state, c.city, c.ev_connector_types, c.n FROM c JOIN pairs p ON c.month = p.prev_month
)
SELECT coalesce(cur.month, prv.month) AS month, coalesce(cur.fuel_type_code, prv.fuel_type_code) AS fuel_type_code,
       coalesce(cur.country, prv.country) AS country, coalesce(cur.state, prv.state) AS state,
       coalesce(cur.city, prv.city) AS city, coalesce(cur.ev_connector_types, prv.ev_connector_types) AS ev_connector_types,
       CAST(coalesce(prv.n, 0) AS BIGINT) AS prev, CAST(coalesce(cur.n, 0) AS BIGINT) AS curr,
       CAST(coalesce(cur.n, 0) - coalesce(prv.n, 0) AS BIGINT) AS change
FROM cur FULL JOIN prv
  ON cur.month = prv.month AND cur.fuel_type_code = prv.fuel_type_code AND cur.country = prv.country
 AND cur.state = prv.state AND cur.city = prv.city AND cur.ev_connector_types = prv.ev_connector_types
