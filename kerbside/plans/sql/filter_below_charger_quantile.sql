-- Rows strictly below the exact 75th percentile of the whole-number level-2 count (null as 0).
WITH v AS (
  SELECT id, request_id, page, rec_pos, CAST(trunc(coalesce(ev_level2_evse_num, 0)) AS BIGINT) AS ev_level2_evse_num
  FROM station_feed
), q AS (
  SELECT quantile_cont(ev_level2_evse_num, 0.75) AS q FROM v
)
SELECT v.id, v.request_id, v.page, v.rec_pos, v.ev_level2_evse_num, q.q FROM v, q WHERE v.ev_level2_evse_num < q.q
