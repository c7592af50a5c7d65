-- Checks of operating electric stations at their next landing, and how many were then planned ('P') or
-- temporarily unavailable ('T'), per network and state of the later record.
WITH z AS (
  SELECT *, regexp_extract(updated_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1) AS zone FROM station_feed WHERE fuel_type_code = 'ELEC'
), t AS (
  SELECT * EXCLUDE (zone),
         CAST(replace(substr(updated_at, 1, 19), 'T', ' ') AS TIMESTAMP)
           - to_minutes(CASE WHEN zone IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr(regexp_replace(zone, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 60
                                     + CAST(substr(regexp_replace(zone, '[^0-9]', '', 'g'), 3, 2) AS INTEGER)) END) AS updated_utc
  FROM z
), landings AS (
  SELECT * FROM t
  QUALIFY row_number() OVER (PARTITION BY id, request_id ORDER BY updated_utc DESC NULLS LAST, page DESC, rec_pos DESC) = 1
), checks AS (
  SELECT *, lag(status_code) OVER (PARTITION BY id ORDER BY request_id) AS before FROM landings
)
SELECT ev_network, state, count(*) AS checks, count(*) FILTER (status_code = 'P') AS to_planned,
       count(*) FILTER (status_code = 'T') AS to_unavailable,
       count(DISTINCT id) FILTER (status_code IN ('P', 'T')) AS stations
FROM checks WHERE before = 'E' GROUP BY ev_network, state
