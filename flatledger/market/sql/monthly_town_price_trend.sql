WITH grid AS (
    SELECT DISTINCT town, unnest((SELECT list(date) FROM calendar WHERE day(date) = 1)) AS date
    FROM towns WHERE town IS NOT NULL
)
SELECT town, date, count(price) AS sales, avg(price) AS avg_price,
       sum(sum(price)) OVER twelve / nullif(sum(count(price)) OVER twelve, 0) AS rolling_avg_price,
       last_value(avg(price) IGNORE NULLS) OVER (PARTITION BY town ORDER BY date)
           AS last_known_price
FROM grid LEFT JOIN priced_sales USING (town, date)
GROUP BY town, date
WINDOW twelve AS (PARTITION BY town ORDER BY date ROWS 11 PRECEDING)
