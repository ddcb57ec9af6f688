SELECT unique_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*) AS snapshots_seen,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM resale_archive) AS is_published
FROM numbered
WHERE feed = 'archive'
GROUP BY unique_id
