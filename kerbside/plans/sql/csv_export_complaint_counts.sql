-- with: complaint_counts
-- The lines of the complaint counts CSV file: header, then one line per row in key order.
SELECT 1 AS line_no, 'manufacturer,productMake,productModel,productYear,components,numComplaints,dateExtraction' AS text
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY manufacturer, productMake, productModel, productYear, components) AS INTEGER),
       CASE WHEN manufacturer IS NULL THEN '' WHEN regexp_matches(manufacturer, '[,"\n\r]') THEN '"' || replace(manufacturer, '"', '""') || '"' ELSE manufacturer END || ',' || CASE WHEN productMake IS NULL THEN '' WHEN regexp_matches(productMake, '[,"\n\r]') THEN '"' || replace(productMake, '"', '""') || '"' ELSE productMake END || ',' || CASE WHEN productModel IS NULL THEN '' WHEN regexp_matches(productModel, '[,"\n\r]') THEN '"' || replace(productModel, '"', '""') || '"' ELSE productModel END || ',' || CASE WHEN productYear IS NULL THEN '' WHEN regexp_matches(productYear, '[,"\n\r]') THEN '"' || replace(productYear, '"', '""') || '"' ELSE productYear END || ',' ||
       CASE WHEN components IS NULL THEN '' WHEN regexp_matches(components, '[,"\n\r]') THEN '"' || replace(components, '"', '""') || '"' ELSE components END || ',' || CAST(numComplaints AS VARCHAR) || ',' || strftime(dateExtraction, '%Y-%m-%d')
FROM complaint_counts
