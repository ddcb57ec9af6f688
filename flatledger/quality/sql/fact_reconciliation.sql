WITH matched AS (
    SELECT date, price,
           (SELECT count(*) FROM towns WHERE town = s.town) AS town_matches,
           (SELECT count(*) FROM storeys WHERE low = s.low) AS storey_matches
    FROM today s
)
SELECT CASE WHEN date IS NULL THEN 'no_month'
            WHEN date < '2017-01-01' THEN 'before_calendar'
            WHEN date > '2025-06-30' THEN 'after_calendar'
            WHEN town_matches + storey_matches = 0 THEN 'no_town_no_storey'
            WHEN town_matches = 0 THEN 'no_town'
            WHEN storey_matches = 0 THEN 'no_storey'
            ELSE 'matched' END AS outcome,
       count(*) AS source_rows,
       sum(CASE WHEN date BETWEEN '2017-01-01' AND '2025-06-30'
                THEN greatest(town_matches, 1) * greatest(storey_matches, 1)
                ELSE 0 END)::BIGINT AS fact_rows,
       sum(price) AS total_price
FROM matched
GROUP BY ALL
