-- with: station_registry_upsert
SELECT country, state, ev_network, count(*) AS stations
FROM station_registry_upsert WHERE fuel_type_code = 'ELEC'
GROUP BY ALL
