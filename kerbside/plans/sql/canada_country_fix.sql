-- Country set to CA for the ten provinces; changed marks rows whose country moved.
SELECT id, request_id, page, rec_pos, state,
       CASE WHEN state IN ('ON', 'QC', 'NS', 'NB', 'MB', 'BC', 'PE', 'SK', 'AB', 'NL') THEN 'CA' ELSE country END AS country,
       (CASE WHEN state IN ('ON', 'QC', 'NS', 'NB', 'MB', 'BC', 'PE', 'SK', 'AB', 'NL') THEN 'CA' ELSE country END)
         IS DISTINCT FROM country AS changed
FROM station_feed
