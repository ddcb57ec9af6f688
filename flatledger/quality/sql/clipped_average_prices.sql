WITH RECURSIVE passes AS (
    SELECT year, town, flat_type, count(*) AS sales, 0::BIGINT AS rounds,
           list(price::DOUBLE) AS prices
    FROM priced_sales
    GROUP BY year, town, flat_type
    UNION ALL
    SELECT year, town, flat_type, sales, rounds + 1,
           -- The last term keeps a price that lies exactly on the bound.
           list_filter(prices, lambda p: abs(p - mean) <= 3 * spread + 1e-12 * mean) AS kept
    FROM (SELECT *, list_avg(prices) AS mean, list_stddev_pop(prices) AS spread FROM passes)
    WHERE len(kept) < len(prices)
)
SELECT year, town, flat_type, sales, len(prices) AS kept_sales, rounds,
       list_avg(prices) AS clipped_avg_price
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY year, town, flat_type)
