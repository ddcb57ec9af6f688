SELECT flat_type,
       avg(price) FILTER (year = 2017) AS avg_2017,
       avg(price) FILTER (year = 2018) AS avg_2018,
       avg(price) FILTER (year = 2019) AS avg_2019,
       avg(price) FILTER (year = 2020) AS avg_2020,
       avg(price) FILTER (year = 2021) AS avg_2021,
       avg(price) FILTER (year = 2022) AS avg_2022,
       avg(price) FILTER (year = 2023) AS avg_2023,
       avg(price) FILTER (year = 2024) AS avg_2024,
       avg(price) FILTER (year = 2025) AS avg_2025,
       avg(price) AS avg_all
FROM sales
GROUP BY ALL
