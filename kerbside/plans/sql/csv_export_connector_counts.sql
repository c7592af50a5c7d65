-- with: connector_counts
-- The lines of the connector counts CSV file: header, then one line per row in key order.
SELECT 1 AS line_no, 'monthYearHistory,fuel_type_code,country,state,city,ev_connector_types,numDifConnectors' AS text
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY monthYearHistory, fuel_type_code, country, state, city, ev_connector_types) AS INTEGER),
       strftime(monthYearHistory, '%Y-%m-%d') || ',' || CASE WHEN fuel_type_code IS NULL THEN '' WHEN regexp_matches(fuel_type_code, '[,"\n\r]') THEN '"' || replace(fuel_type_code, '"', '""') || '"' ELSE fuel_type_code END || ',' || CASE WHEN country IS NULL THEN '' WHEN regexp_matches(country, '[,"\n\r]') THEN '"' || replace(country, '"', '""') || '"' ELSE country END || ',' || CASE WHEN state IS NULL THEN '' WHEN regexp_matches(state, '[,"\n\r]') THEN '"' || replace(state, '"', '""') || '"' ELSE state END || ',' ||
       CASE WHEN city IS NULL THEN '' WHEN regexp_matches(city, '[,"\n\r]') THEN '"' || replace(city, '"', '""') || '"' ELSE city END || ',' || CASE WHEN ev_connector_types IS NULL THEN '' WHEN regexp_matches(ev_connector_types, '[,"\n\r]') THEN '"' || replace(ev_connector_types, '"', '""') || '"' ELSE ev_connector_types END || ',' || CAST(numDifConnectors AS VARCHAR)
FROM connector_counts
