-- One row per landed complaint row and listed product; a null or empty list gives one row
-- with null product fields. The complaint's own manufacturer is kept.
WITH rows AS (
  SELECT odiNumber, request_id, ingested_at, manufacturer,
         unnest(CASE WHEN products IS NULL OR len(products) = 0 THEN [NULL] ELSE products END) AS p
  FROM complaint_feed
)
SELECT odiNumber, request_id, ingested_at, manufacturer,
       p.type AS type, p.productYear AS productYear, p.productMake AS productMake,
       p.productModel AS productModel
FROM rows
