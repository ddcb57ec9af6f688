SELECT snapshot_date, count(*) AS files, count(*) FILTER (status != 'ok') AS unusable_files,
       (SELECT count(*) FROM landed WHERE snapshot_date = f.snapshot_date) AS rows_landed,
       (SELECT sum(price) FROM published
        WHERE feed = 'downloads' AND snapshot_date = f.snapshot_date) AS total_price
FROM csv_files f
GROUP BY snapshot_date
