-- The registry as of every month's end, built anew for each from all rows fetched until then, compared
-- column by column with that of the month before.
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
), months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS previous
  FROM (SELECT DISTINCT CAST(date_trunc('month', fetched_at) AS DATE) AS month FROM station_feed)
), registries AS (
  SELECT * FROM t JOIN months ON t.fetched_at < months.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY updated_utc DESC NULLS LAST, request_id DESC, page DESC, rec_pos DESC) = 1
), compared AS (
  SELECT r.month, r.id, CASE WHEN b.id IS NULL THEN 'added' ELSE 'changed' END AS change,
         CASE WHEN b.id IS NULL THEN [] ELSE list_filter([
         CASE WHEN r.access_code IS DISTINCT FROM b.access_code THEN 'access_code' END,
         CASE WHEN r.access_days_time IS DISTINCT FROM b.access_days_time THEN 'access_days_time' END,
         CASE WHEN r.city IS DISTINCT FROM b.city THEN 'city' END,
         CASE WHEN r.cng_vehicle_class IS DISTINCT FROM b.cng_vehicle_class THEN 'cng_vehicle_class' END,
         CASE WHEN r.country IS DISTINCT FROM b.country THEN 'country' END,
         CASE WHEN r.date_last_confirmed IS DISTINCT FROM b.date_last_confirmed THEN 'date_last_confirmed' END,
         CASE WHEN r.ev_connector_types IS DISTINCT FROM b.ev_connector_types THEN 'ev_connector_types' END,
         CASE WHEN r.ev_dc_fast_num IS DISTINCT FROM b.ev_dc_fast_num THEN 'ev_dc_fast_num' END,
         CASE WHEN r.ev_level1_evse_num IS DISTINCT FROM b.ev_level1_evse_num THEN 'ev_level1_evse_num' END,
         CASE WHEN r.ev_level2_evse_num IS DISTINCT FROM b.ev_level2_evse_num THEN 'ev_level2_evse_num' END,
         CASE WHEN r.ev_network IS DISTINCT FROM b.ev_network THEN 'ev_network' END,
         CASE WHEN r.ev_network_web IS DISTINCT FROM b.ev_network_web THEN 'ev_network_web' END,
         CASE WHEN r.ev_pricing IS DISTINCT FROM b.ev_pricing THEN 'ev_pricing' END,
         CASE WHEN r.ev_workplace_charging IS DISTINCT FROM b.ev_workplace_charging THEN 'ev_workplace_charging' END,
         CASE WHEN r.facility_type IS DISTINCT FROM b.facility_type THEN 'facility_type' END,
         CASE WHEN r.fuel_type_code IS DISTINCT FROM b.fuel_type_code THEN 'fuel_type_code' END,
         CASE WHEN r.groups_with_access_code IS DISTINCT FROM b.groups_with_access_code THEN 'groups_with_access_code' END,
         CASE WHEN r.groups_with_access_code_fr IS DISTINCT FROM b.groups_with_access_code_fr THEN 'groups_with_access_code_fr' END,
         CASE WHEN r.latitude IS DISTINCT FROM b.latitude THEN 'latitude' END,
         CASE WHEN r.lng_vehicle_class IS DISTINCT FROM b.lng_vehicle_class THEN 'lng_vehicle_class' END,
         CASE WHEN r.longitude IS DISTINCT FROM b.longitude THEN 'longitude' END,
         CASE WHEN r.ng_fill_type_code IS DISTINCT FROM b.ng_fill_type_code THEN 'ng_fill_type_code' END,
         CASE WHEN r.ng_psi IS DISTINCT FROM b.ng_psi THEN 'ng_psi' END,
         CASE WHEN r.ng_vehicle_class IS DISTINCT FROM b.ng_vehicle_class THEN 'ng_vehicle_class' END,
         CASE WHEN r.open_date IS DISTINCT FROM b.open_date THEN 'open_date' END,
         CASE WHEN r.owner_type_code IS DISTINCT FROM b.owner_type_code THEN 'owner_type_code' END,
         CASE WHEN r.state IS DISTINCT FROM b.state THEN 'state' END,
         CASE WHEN r.station_name IS DISTINCT FROM b.station_name THEN 'station_name' END,
         CASE WHEN r.station_phone IS DISTINCT FROM b.station_phone THEN 'station_phone' END,
         CASE WHEN r.status_code IS DISTINCT FROM b.status_code THEN 'status_code' END,
         CASE WHEN r.street_address IS DISTINCT FROM b.street_address THEN 'street_address' END,
         CASE WHEN r.zip IS DISTINCT FROM b.zip THEN 'zip' END
         ], lambda c: c IS NOT NULL) END AS changed_columns
  FROM registries r LEFT JOIN registries b ON b.month = r.previous AND b.id = r.id
  WHERE r.previous IS NOT NULL
)
SELECT month, id, change, changed_columns FROM compared WHERE change = 'added' OR len(changed_columns) > 0
