-- with: clean_complaints
-- Clean rows per manufacturer, make, model, model year and component piece, none of them null,
-- stamped with the run date.
SELECT manufacturer, productMake, productModel, productYear, components,
       count(*) AS numComplaints, current_date AS dateExtraction
FROM clean_complaints
WHERE manufacturer IS NOT NULL AND productMake IS NOT NULL AND productModel IS NOT NULL
  AND productYear IS NOT NULL AND components IS NOT NULL
GROUP BY manufacturer, productMake, productModel, productYear, components
ORDER BY manufacturer, productMake, productModel, productYear, components
