-- One row per landed row and connector element; a null or empty list gives one null connector.
SELECT id, request_id, page, rec_pos,
       unnest(CASE WHEN ev_connector_types IS NULL OR len(ev_connector_types) = 0 THEN [NULL]
                   ELSE ev_connector_types END) AS connector
FROM station_feed
