SELECT year, lease_value_category, price_tier,
       count(*) AS sales, count(*) - count(price) AS unpriced_sales,
       count(*) / sum(count(*)) OVER (PARTITION BY year, lease_value_category) AS share
FROM sales
GROUP BY year, lease_value_category, price_tier
