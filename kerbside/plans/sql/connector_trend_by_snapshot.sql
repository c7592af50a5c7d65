-- Per landing month M: the registry over rows fetched before the next month (latest updated_at
-- instant, ties to later input order); operating electric stations per distinct connector type
-- (null or empty lists count under a null connector). Computed by brute force, month by month.
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', fetched_at) AS DATE) AS month FROM station_feed
), z AS (
  SELECT *, regexp_extract(updated_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1) AS zone FROM station_feed
), t AS (
  SELECT id, request_id, page, rec_pos, fetched_at, fuel_type_code, status_code, ev_connector_types,
         CAST(replace(substr(updated_at, 1, 19), 'T', ' ') AS TIMESTAMP)
           - to_minutes(CASE WHEN zone IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr(regexp_replace(zone, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 60
                                     + CAST(substr(regexp_replace(zone, '[^0-9]', '', 'g'), 3, 2) AS INTEGER)) END) AS utc
  FROM z
), r AS (
  SELECT months.month, t.*, row_number() OVER (
           PARTITION BY months.month, t.id ORDER BY utc DESC NULLS LAST, request_id DESC, page DESC, rec_pos DESC) AS rn
  FROM months JOIN t ON t.fetched_at < months.month + INTERVAL 1 MONTH
), cur AS (
  SELECT * FROM r WHERE rn = 1 AND fuel_type_code = 'ELEC' AND status_code = 'E'
), conn AS (
  SELECT month, id,
         unnest(CASE WHEN ev_connector_types IS NULL OR len(ev_connector_types) = 0 THEN [NULL]
                     ELSE list_distinct(ev_connector_types) END) AS connector
  FROM cur
)
SELECT month, connector, count(*) AS stations FROM conn GROUP BY ALL
