-- with: clean_stations
-- Clean rows per snapshot date, fuel, country, state, city and connector, none of them null.
SELECT monthYearHistory, fuel_type_code, country, state, city, ev_connector_types, count(*) AS numDifConnectors
FROM clean_stations
WHERE monthYearHistory IS NOT NULL AND fuel_type_code IS NOT NULL AND country IS NOT NULL AND state IS NOT NULL
  AND city IS NOT NULL AND ev_connector_types IS NOT NULL
GROUP BY ALL
