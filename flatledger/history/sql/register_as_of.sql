SELECT main_row.*
FROM main_of_snapshots
WHERE unique_id IN (
    SELECT unique_id FROM numbered
    WHERE feed = 'archive' AND snapshot_date = (
        SELECT max(snapshot_date) FROM resale_archive WHERE snapshot_date <= DATE '2025-05-01')
)
