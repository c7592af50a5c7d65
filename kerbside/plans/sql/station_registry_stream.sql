-- with: station_registry_upsert
-- The registry after the whole feed has streamed in: the same rows as the one-go merge.
SELECT * FROM station_registry_upsert
