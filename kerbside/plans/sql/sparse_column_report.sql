-- Null share of every station record column over all rows; deprecated columns and those over
-- half null are marked as dropped.
WITH shares AS (
  SELECT avg(CAST(COLUMNS(* EXCLUDE (request_id, page, rec_pos, fetched_at)) IS NULL AS DOUBLE))
  FROM station_feed
), long AS (
  UNPIVOT shares ON COLUMNS(*) INTO NAME column_name VALUE null_share
)
SELECT column_name, null_share,
       column_name IN ('groups_with_access_code', 'groups_with_access_code_fr', 'ng_fill_type_code', 'ng_psi',
                       'ng_vehicle_class', 'cng_vehicle_class', 'lng_vehicle_class') AS deprecated,
       column_name IN ('groups_with_access_code', 'groups_with_access_code_fr', 'ng_fill_type_code', 'ng_psi',
                       'ng_vehicle_class', 'cng_vehicle_class', 'lng_vehicle_class') OR null_share > 0.5 AS dropped
FROM long
