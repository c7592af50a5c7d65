-- One row per complaint number: scalars of the latest landing (ties to the greatest request_id),
-- first and last landing time, distinct landings and the sorted distinct products.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY odiNumber ORDER BY ingested_at DESC, request_id DESC) AS rn
  FROM complaint_feed
), agg AS (
  SELECT odiNumber, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
         CAST(count(DISTINCT (request_id, ingested_at)) AS INTEGER) AS landings
  FROM complaint_feed GROUP BY odiNumber
), prods AS (
  SELECT odiNumber, list_sort(list(DISTINCT {'productMake': p.productMake, 'productModel': p.productModel, 'productYear': p.productYear})) AS products
  FROM (SELECT odiNumber, unnest(products) AS p FROM complaint_feed)
  GROUP BY odiNumber
)
SELECT r.odiNumber, r.manufacturer, r.crash, r.fire, r.numberOfInjuries, r.numberOfDeaths, r.dateOfIncident,
       r.dateComplaintFiled, r.components, agg.first_ingested_at, agg.last_ingested_at, agg.landings,
       coalesce(prods.products, []) AS products
FROM ranked r JOIN agg USING (odiNumber) LEFT JOIN prods USING (odiNumber)
WHERE r.rn = 1
