SELECT town, street_name, block, flat_type,
       max(date) AS latest_date,
       count(*) FILTER (is_latest) AS latest_sales,
       avg(price) FILTER (is_latest) AS latest_price,
       max(price) AS record_price,
       first(date ORDER BY price DESC, date) AS record_date
FROM (
    SELECT *, date = max(date) OVER (PARTITION BY town, street_name, block, flat_type) AS is_latest
    FROM priced_sales
    WHERE town || street_name || block || flat_type IS NOT NULL
)
GROUP BY ALL
