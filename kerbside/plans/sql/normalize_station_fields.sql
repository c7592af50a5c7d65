-- Typed and normalized station fields, one row per landed row.
WITH hosts AS (
  SELECT *, string_split(ev_network_web, '/')[3] AS host,
         coalesce(regexp_replace(station_phone, '[^a-zA-Z0-9]', '', 'g'), '0000000000') AS phone
  FROM station_feed
)
SELECT id, request_id, page, rec_pos,
       CAST(coalesce(date_last_confirmed, '1900-01-01') AS DATE) AS date_last_confirmed,
       CAST(coalesce(open_date, '1900-01-01') AS DATE) AS open_date,
       CASE WHEN updated_at IS NULL THEN TIMESTAMP '1900-01-01 00:00:00'
            ELSE CAST(replace(substr(updated_at, 1, 19), 'T', ' ') AS TIMESTAMP) END AS updated_at,
       CAST(trunc(coalesce(ev_level2_evse_num, 0)) AS BIGINT) AS ev_level2_evse_num,
       coalesce(ev_workplace_charging, false) AS ev_workplace_charging,
       coalesce(access_days_time, 'N/D') AS access_days_time,
       coalesce(ev_network, 'N/D') AS ev_network,
       CASE WHEN host IS NULL THEN 'N/D' WHEN host = 'N/D' OR contains(host, 'www.') THEN host
            ELSE 'www.' || host END AS ev_network_web,
       substr(phone, 1, 3) || '-' || substr(phone, 4, 3) || '-' || substr(phone, 7, 4) AS station_phone
FROM hosts
