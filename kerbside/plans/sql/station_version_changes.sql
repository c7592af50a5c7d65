-- with: station_registry_upsert
-- Stations with two or more distinct records: span of updated_at instants and level-2 count of the
-- earliest (ties to earlier input order) and latest (ties to later input order) row.
WITH z AS (
  SELECT *, regexp_extract(updated_at, '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1) AS zone FROM station_feed
), t AS (
  SELECT id, request_id, page, rec_pos, ev_level2_evse_num,
         CAST(replace(substr(updated_at, 1, 19), 'T', ' ') AS TIMESTAMP)
           - to_minutes(CASE WHEN zone IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN zone[1] = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr(regexp_replace(zone, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 60
                                     + CAST(substr(regexp_replace(zone, '[^0-9]', '', 'g'), 3, 2) AS INTEGER)) END) AS utc
  FROM z
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY utc ASC NULLS FIRST, request_id, page, rec_pos) AS rf,
            row_number() OVER (PARTITION BY id ORDER BY utc DESC NULLS LAST, request_id DESC, page DESC, rec_pos DESC) AS rl
  FROM t
)
SELECT g.id, g.versions, a.first_updated, a.last_updated, f.ev_level2_evse_num AS level2_first, l.ev_level2_evse_num AS level2_last
FROM station_registry_upsert g
JOIN (SELECT id, min(utc) AS first_updated, max(utc) AS last_updated FROM t GROUP BY id) a USING (id)
JOIN (SELECT id, ev_level2_evse_num FROM r WHERE rf = 1) f USING (id)
JOIN (SELECT id, ev_level2_evse_num FROM r WHERE rl = 1) l USING (id)
WHERE g.versions >= 2
