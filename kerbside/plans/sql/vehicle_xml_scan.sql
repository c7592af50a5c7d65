-- One row per XML vehicle response (copies once): child element texts of the vehicle root with the
-- five predefined entities decoded; numbers whole only. Well-formedness is approximated here by a
-- complete <vehicle>...</vehicle> document; the Spark query parses each body.
WITH d AS (
  SELECT DISTINCT response_id, request_id, body FROM api_responses
  WHERE endpoint = 'vehicle' AND status_code = 200
    AND regexp_full_match(body, '\s*(<\?xml[^>]*\?>\s*)?<vehicle>.*</vehicle>\s*', 's')
), x AS (
  SELECT response_id, request_id,
         CASE WHEN regexp_matches(body, '<id>') THEN replace(replace(replace(replace(replace(regexp_extract(body, '<id>(.*?)</id>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS id, CASE WHEN regexp_matches(body, '<year>') THEN replace(replace(replace(replace(replace(regexp_extract(body, '<year>(.*?)</year>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS year, CASE WHEN regexp_matches(body, '<make>') THEN replace(replace(replace(replace(replace(regexp_extract(body, '<make>(.*?)</make>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS make, CASE WHEN regexp_matches(body, '<model>') THEN replace(replace(replace(replace(replace(regexp_extract(body, '<model>(.*?)</model>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS model, CASE WHEN regexp_matches(body, '<atvType>') THEN replace(replace(replace(replace(replace(regexp_extract(body, '<atvType>(.*?)</atvType>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS atvType,
         CASE WHEN regexp_matches(body, '<fuelType>') THEN replace(replace(replace(replace(replace(regexp_extract(body, '<fuelType>(.*?)</fuelType>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS fuelType, CASE WHEN regexp_matches(body, '<city08>') THEN replace(replace(replace(replace(replace(regexp_extract(body, '<city08>(.*?)</city08>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS city08, CASE WHEN regexp_matches(body, '<highway08>') THEN replace(replace(replace(replace(replace(regexp_extract(body, '<highway08>(.*?)</highway08>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS highway08, CASE WHEN regexp_matches(body, '<range>') THEN replace(replace(replace(replace(replace(regexp_extract(body, '<range>(.*?)</range>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') END AS range
  FROM d
)
SELECT response_id, request_id, CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim(id), '\.0*$', '') AS BIGINT) END AS vehicle_id, CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim(year), '\.0*$', '') AS INTEGER) END AS year, make, model, atvType, fuelType,
       CASE WHEN regexp_full_match(trim(city08), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim(city08), '\.0*$', '') AS INTEGER) END AS city08, CASE WHEN regexp_full_match(trim(highway08), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim(highway08), '\.0*$', '') AS INTEGER) END AS highway08, CASE WHEN regexp_full_match(trim(range), '[+-]?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_replace(trim(range), '\.0*$', '') AS INTEGER) END AS range
FROM x
