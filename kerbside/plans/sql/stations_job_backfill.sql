-- Connector counts per landing month, each month cleaned on its own rows (its own sparse columns,
-- first copies, city lookup and quantile), with the month's last day as snapshot date.
WITH m AS (
  SELECT * EXCLUDE (groups_with_access_code, groups_with_access_code_fr, ng_fill_type_code, ng_psi, ng_vehicle_class,
                    cng_vehicle_class, lng_vehicle_class),
         CAST(date_trunc('month', fetched_at) AS DATE) AS month
  FROM station_feed
), shares AS (
  SELECT month,
         avg(CAST(station_name IS NULL AS DOUBLE)) > 0.5 AS s_station_name, avg(CAST(status_code IS NULL AS DOUBLE)) > 0.5 AS s_status_code,
         avg(CAST(street_address IS NULL AS DOUBLE)) > 0.5 AS s_street_address, avg(CAST(zip IS NULL AS DOUBLE)) > 0.5 AS s_zip,
         avg(CAST(latitude IS NULL AS DOUBLE)) > 0.5 AS s_latitude, avg(CAST(longitude IS NULL AS DOUBLE)) > 0.5 AS s_longitude,
         avg(CAST(owner_type_code IS NULL AS DOUBLE)) > 0.5 AS s_owner_type_code, avg(CAST(facility_type IS NULL AS DOUBLE)) > 0.5 AS s_facility_type,
         avg(CAST(ev_level1_evse_num IS NULL AS DOUBLE)) > 0.5 AS s_ev_level1_evse_num, avg(CAST(ev_dc_fast_num IS NULL AS DOUBLE)) > 0.5 AS s_ev_dc_fast_num,
         avg(CAST(ev_pricing IS NULL AS DOUBLE)) > 0.5 AS s_ev_pricing
  FROM m GROUP BY month
), nulled AS (
  SELECT m.* REPLACE (
           CASE WHEN s_station_name THEN NULL ELSE station_name END AS station_name,
           CASE WHEN s_status_code THEN NULL ELSE status_code END AS status_code,
           CASE WHEN s_street_address THEN NULL ELSE street_address END AS street_address,
           CASE WHEN s_zip THEN NULL ELSE zip END AS zip,
           CASE WHEN s_latitude THEN NULL ELSE latitude END AS latitude,
           CASE WHEN s_longitude THEN NULL ELSE longitude END AS longitude,
           CASE WHEN s_owner_type_code THEN NULL ELSE owner_type_code END AS owner_type_code,
           CASE WHEN s_facility_type THEN NULL ELSE facility_type END AS facility_type,
           CASE WHEN s_ev_level1_evse_num THEN NULL ELSE ev_level1_evse_num END AS ev_level1_evse_num,
           CASE WHEN s_ev_dc_fast_num THEN NULL ELSE ev_dc_fast_num END AS ev_dc_fast_num,
           CASE WHEN s_ev_pricing THEN NULL ELSE ev_pricing END AS ev_pricing)
  FROM m JOIN shares USING (month)
), firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY month, id, station_name, fuel_type_code, status_code, street_address, city, state, zip, country, latitude,
                   longitude, access_code, access_days_time, owner_type_code, facility_type, date_last_confirmed, open_date,
                   updated_at, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_num, ev_workplace_charging, ev_network,
                   ev_network_web, ev_pricing, station_phone, ev_connector_types
      ORDER BY request_id, page, rec_pos) AS rn
    FROM nulled
  ) WHERE rn = 1
), s3 AS (
  SELECT * REPLACE (CASE WHEN state IN ('ON', 'QC', 'NS', 'NB', 'MB', 'BC', 'PE', 'SK', 'AB', 'NL') THEN 'CA' ELSE country END AS country),
         last_day(month) AS monthYearHistory
  FROM firsts
), lookup AS (
  SELECT month, city, state AS first_state FROM (
    SELECT month, city, state, row_number() OVER (PARTITION BY month, city ORDER BY request_id, page, rec_pos) AS rn FROM s3
  ) WHERE rn = 1
), s6 AS (
  SELECT s3.* EXCLUDE (state), lookup.first_state AS state
  FROM s3 LEFT JOIN lookup ON s3.month = lookup.month AND s3.city IS NOT DISTINCT FROM lookup.city
  WHERE lookup.first_state IS NOT NULL AND s3.access_code IS NOT NULL AND s3.city IS NOT NULL
    AND NOT regexp_matches(s3.city, '\p{Nd}')
), s7 AS (
  SELECT *, CAST(trunc(coalesce(ev_level2_evse_num, 0)) AS BIGINT) AS l2 FROM s6
), q AS (
  SELECT month, quantile_cont(l2, 0.75) AS q FROM s7 GROUP BY month
), s9 AS (
  SELECT s7.monthYearHistory, s7.fuel_type_code, s7.country, s7.state, s7.city,
         unnest(CASE WHEN ev_connector_types IS NULL OR len(ev_connector_types) = 0 THEN [NULL] ELSE ev_connector_types END) AS ev_connector_types
  FROM s7 JOIN q USING (month) WHERE s7.l2 < q.q
)
SELECT monthYearHistory, fuel_type_code, country, state, city, ev_connector_types, count(*) AS numDifConnectors
FROM s9
WHERE fuel_type_code = 'ELEC' AND country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND ev_connector_types IS NOT NULL
GROUP BY ALL
