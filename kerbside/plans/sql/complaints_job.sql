-- with: complaint_counts
-- The complaint counts as appended to an empty history table.
SELECT * FROM complaint_counts
