-- One row per station id: the row with the greatest updated_at instant (zone applied, text without
-- zone is UTC), ties to the latest in input order; updated_utc and the distinct record versions.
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
), versions AS (
  SELECT id, CAST(count(*) AS INTEGER) AS versions FROM (
    SELECT DISTINCT id, station_name, fuel_type_code, status_code, street_address, city, state, zip, country,
           latitude, longitude, access_code, access_days_time, owner_type_code, facility_type,
           date_last_confirmed, open_date, updated_at, ev_level1_evse_num, ev_level2_evse_num,
           ev_dc_fast_num, ev_workplace_charging, ev_network, ev_network_web, ev_pricing, station_phone,
           ev_connector_types, groups_with_access_code, groups_with_access_code_fr, ng_fill_type_code,
           ng_psi, ng_vehicle_class, cng_vehicle_class, lng_vehicle_class
    FROM station_feed
  ) GROUP BY id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_utc DESC NULLS LAST, request_id DESC, page DESC, rec_pos DESC) AS rn
  FROM t
)
SELECT ranked.* EXCLUDE (rn), versions.versions
FROM ranked JOIN versions USING (id)
WHERE rn = 1
