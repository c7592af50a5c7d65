-- with: station_registry_upsert
SELECT country, state, count(*) AS stations,
       quantile_cont(ev_level2_evse_num, 0.25) AS p25, quantile_cont(ev_level2_evse_num, 0.5) AS p50,
       quantile_cont(ev_level2_evse_num, 0.75) AS p75
FROM station_registry_upsert WHERE ev_level2_evse_num IS NOT NULL
GROUP BY ALL
