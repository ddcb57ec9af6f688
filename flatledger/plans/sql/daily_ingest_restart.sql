SELECT snapshot_date,
       (SELECT count(*) FROM landed WHERE snapshot_date = d.snapshot_date) AS rows_landed,
       (SELECT count(*) FROM main_of_downloads WHERE snapshot_date = d.snapshot_date)
           AS rows_inserted,
       (SELECT count(*) FROM main_of_downloads WHERE snapshot_date <= d.snapshot_date) AS main_rows
FROM (SELECT DISTINCT snapshot_date FROM resale_downloads) d
