-- with: station_registry_upsert
-- The nearest public electric station with fast ports for each one without, from all pairs of both.
WITH p AS (
  SELECT id, coalesce(ev_dc_fast_num > 0, false) AS fast, radians(latitude) AS lat, radians(longitude) AS lon
  FROM station_registry_upsert
  WHERE fuel_type_code = 'ELEC' AND status_code = 'E' AND access_code = 'public'
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT s.id, f.id AS nearest_id,
         2 * 6371.0088 * asin(least(1, sqrt(pow(sin((f.lat - s.lat) / 2), 2) + cos(s.lat) * cos(f.lat) * pow(sin((f.lon - s.lon) / 2), 2)))) AS distance_km
  FROM (SELECT * FROM p WHERE NOT fast) s LEFT JOIN (SELECT * FROM p WHERE fast) f ON true
)
SELECT id, nearest_id, distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, nearest_id) = 1
