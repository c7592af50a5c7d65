-- The stations cleaning in its order. The mostly-null columns of these tables (owner_type_code,
-- facility_type, ev_level1_evse_num, ev_dc_fast_num, ev_pricing) are named here; the Spark job
-- finds them by profiling. The run date is today.
WITH base AS (
  SELECT id, request_id, page, rec_pos, station_name, fuel_type_code, status_code, street_address, city, state,
         zip, country, latitude, longitude, access_code, access_days_time, date_last_confirmed, open_date,
         updated_at, ev_level2_evse_num, ev_workplace_charging, ev_network, ev_network_web, station_phone,
         ev_connector_types
  FROM station_feed
), firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, station_name, fuel_type_code, status_code, street_address, city, state, zip, country,
                   latitude, longitude, access_code, access_days_time, date_last_confirmed, open_date, updated_at,
                   ev_level2_evse_num, ev_workplace_charging, ev_network, ev_network_web, station_phone,
                   ev_connector_types
      ORDER BY request_id, page, rec_pos) AS rn
    FROM base
  ) WHERE rn = 1
), s3 AS (
  SELECT * REPLACE (
           coalesce(access_days_time, 'N/D') AS access_days_time,
           CASE WHEN state IN ('ON', 'QC', 'NS', 'NB', 'MB', 'BC', 'PE', 'SK', 'AB', 'NL') THEN 'CA' ELSE country END AS country),
         current_date AS monthYearHistory
  FROM firsts
), lookup AS (
  SELECT city, state AS first_state FROM (
    SELECT city, state, row_number() OVER (PARTITION BY city ORDER BY request_id, page, rec_pos) AS rn FROM s3
  ) WHERE rn = 1
), s6 AS (
  SELECT s3.* EXCLUDE (state), lookup.first_state AS state
  FROM s3 LEFT JOIN lookup ON s3.city IS NOT DISTINCT FROM lookup.city
  WHERE lookup.first_state IS NOT NULL AND s3.access_code IS NOT NULL AND s3.city IS NOT NULL
    AND NOT regexp_matches(s3.city, '\p{Nd}')
), s7 AS (
  SELECT * REPLACE (
           CAST(coalesce(date_last_confirmed, '1900-01-01') AS DATE) AS date_last_confirmed,
           CAST(coalesce(open_date, '1900-01-01') AS DATE) AS open_date,
           CASE WHEN updated_at IS NULL THEN TIMESTAMP '1900-01-01 00:00:00'
                ELSE CAST(replace(substr(updated_at, 1, 19), 'T', ' ') AS TIMESTAMP) END AS updated_at,
           CAST(trunc(coalesce(ev_level2_evse_num, 0)) AS BIGINT) AS ev_level2_evse_num,
           coalesce(ev_workplace_charging, false) AS ev_workplace_charging,
           coalesce(ev_network, 'N/D') AS ev_network,
           CASE WHEN string_split(ev_network_web, '/')[3] IS NULL THEN 'N/D'
                WHEN string_split(ev_network_web, '/')[3] = 'N/D' OR contains(string_split(ev_network_web, '/')[3], 'www.')
                  THEN string_split(ev_network_web, '/')[3]
                ELSE 'www.' || string_split(ev_network_web, '/')[3] END AS ev_network_web,
           substr(coalesce(regexp_replace(station_phone, '[^a-zA-Z0-9]', '', 'g'), '0000000000'), 1, 3) || '-' ||
           substr(coalesce(regexp_replace(station_phone, '[^a-zA-Z0-9]', '', 'g'), '0000000000'), 4, 3) || '-' ||
           substr(coalesce(regexp_replace(station_phone, '[^a-zA-Z0-9]', '', 'g'), '0000000000'), 7, 4) AS station_phone)
  FROM s6
), q AS (
  SELECT quantile_cont(ev_level2_evse_num, 0.75) AS q FROM s7
), s9 AS (
  SELECT s7.* EXCLUDE (ev_connector_types),
         unnest(CASE WHEN ev_connector_types IS NULL OR len(ev_connector_types) = 0 THEN [NULL]
                     ELSE ev_connector_types END) AS ev_connector_types
  FROM s7, q WHERE s7.ev_level2_evse_num < q.q
)
SELECT id, station_name, fuel_type_code, status_code, street_address, city, zip, country, latitude, longitude,
       access_code, access_days_time, date_last_confirmed, open_date, updated_at, ev_level2_evse_num,
       ev_workplace_charging, ev_network, ev_network_web, station_phone, ev_connector_types, monthYearHistory, state
FROM s9 WHERE fuel_type_code = 'ELEC'
