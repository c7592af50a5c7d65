-- with: station_registry_upsert
SELECT CAST(year(CASE WHEN regexp_full_match(open_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(open_date AS DATE) END) AS INTEGER) AS open_year,
       fuel_type_code, count(*) AS stations, count(*) FILTER (WHERE status_code = 'E') AS operating
FROM station_registry_upsert
GROUP BY ALL
