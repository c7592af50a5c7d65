-- One row per distinct station record (all columns but request_id, page, rec_pos, fetched_at),
-- carrying the landing position of its first copy.
SELECT * EXCLUDE (rn, fetched_at) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id, station_name, fuel_type_code, status_code, street_address, city, state, zip, country,
                 latitude, longitude, access_code, access_days_time, owner_type_code, facility_type,
                 date_last_confirmed, open_date, updated_at, ev_level1_evse_num, ev_level2_evse_num,
                 ev_dc_fast_num, ev_workplace_charging, ev_network, ev_network_web, ev_pricing, station_phone,
                 ev_connector_types, groups_with_access_code, groups_with_access_code_fr, ng_fill_type_code,
                 ng_psi, ng_vehicle_class, cng_vehicle_class, lng_vehicle_class
    ORDER BY request_id, page, rec_pos) AS rn
  FROM station_feed
) WHERE rn = 1
