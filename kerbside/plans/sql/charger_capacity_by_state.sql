-- with: station_registry_upsert
SELECT country, state, count(*) AS stations,
       count(*) FILTER (WHERE access_code = 'public') AS public_stations,
       CAST(sum(coalesce(ev_level2_evse_num, 0)) AS BIGINT) AS level2_ports,
       CAST(sum(coalesce(ev_dc_fast_num, 0)) AS BIGINT) AS dc_fast_ports,
       avg(CASE WHEN ev_dc_fast_num > 0 THEN 1.0 ELSE 0.0 END) AS dc_share
FROM station_registry_upsert WHERE fuel_type_code = 'ELEC'
GROUP BY ALL
