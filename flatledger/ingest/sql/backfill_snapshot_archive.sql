WITH ids AS (
    SELECT snapshot_date, unique_id, min(snapshot_date) OVER (PARTITION BY unique_id) AS first_seen
    FROM numbered WHERE feed = 'archive'
),
dropped AS (
    SELECT day_after AS snapshot_date, unique_id FROM ids JOIN archive_days USING (snapshot_date)
    EXCEPT SELECT snapshot_date, unique_id FROM ids
)
SELECT snapshot_date,
       count(*) AS rows_read,
       count(*) FILTER (first_seen = snapshot_date) AS rows_inserted,
       count(*) FILTER (first_seen < snapshot_date) AS rows_known,
       (SELECT count(*) FROM dropped WHERE snapshot_date = i.snapshot_date) AS rows_dropped,
       (SELECT count(DISTINCT unique_id) FROM ids WHERE snapshot_date <= i.snapshot_date)
           AS main_rows
FROM ids i
GROUP BY snapshot_date
