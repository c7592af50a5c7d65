-- with: clean_complaints
-- Distinct complaint numbers per manufacturer, make, model, year and non-empty component.
SELECT manufacturer, productMake, productModel, productYear, components,
       count(DISTINCT odiNumber) AS numComplaints
FROM clean_complaints
WHERE manufacturer IS NOT NULL AND productMake IS NOT NULL AND productModel IS NOT NULL
  AND productYear IS NOT NULL AND components IS NOT NULL AND components <> ''
GROUP BY ALL
