SELECT town, street_name, block, count(*) AS sales, min(date) AS first_date, max(date) AS last_date,
       list_sort(list_distinct(list(flat_type))) AS flat_types,
       median(price::DOUBLE) AS median_price,
       avg(price) FILTER (is_latest) AS latest_price
FROM (
    SELECT *, date = max(date) OVER (PARTITION BY town, street_name, block) AS is_latest
    FROM priced_sales
    WHERE town IS NOT NULL AND street_name IS NOT NULL AND block IS NOT NULL
)
GROUP BY town, street_name, block
