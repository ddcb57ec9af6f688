SELECT day::DATE AS date, year(day) AS year, month(day) AS month_number,
       monthname(day) AS month_name
FROM (
    SELECT unnest(generate_series(DATE '2017-01-01', max(snapshot_date), INTERVAL 1 DAY)) AS day
    FROM resale_downloads
)
