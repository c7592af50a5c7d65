-- with: station_registry_upsert
SELECT country, state, fuel_type_code, count(*) AS stations,
       count(*) / sum(count(*)) OVER (PARTITION BY country, state) AS share
FROM station_registry_upsert
GROUP BY country, state, fuel_type_code
