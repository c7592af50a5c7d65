-- with: connector_counts
-- The connector counts as appended to an empty history table.
SELECT * FROM connector_counts
