-- One row per station id and updated_at instant (zone applied, text without zone is UTC), the latest in
-- input order, with that instant and the station's next one.
WITH z AS (
  SELECT *, regexp_extract(updated_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1) AS zone FROM station_feed
), t AS (
  SELECT * EXCLUDE (zone),
         CAST(replace(substr(updated_at, 1, 19), 'T', ' ') AS TIMESTAMP)
           - to_minutes(CASE WHEN zone IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr(regexp_replace(zone, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 60
                                     + CAST(substr(regexp_replace(zone, '[^0-9]', '', 'g'), 3, 2) AS INTEGER)) END) AS updated_utc
  FROM z
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, updated_utc ORDER BY request_id DESC, page DESC, rec_pos DESC) AS rn FROM t
)
SELECT * EXCLUDE (rn, updated_utc), updated_utc AS valid_from,
       lead(updated_utc) OVER (PARTITION BY id ORDER BY updated_utc NULLS FIRST) AS valid_to
FROM ranked WHERE rn = 1
