SELECT date, town, street_name, block, flat_type, area AS floor_area_sqm, price AS resale_price,
       unit_price,
       count(as_peer) OVER year_before AS peer_sales,
       avg(as_peer) OVER year_before AS peer_unit_price,
       unit_price / peer_unit_price AS price_factor
FROM (
    SELECT *, CASE WHEN town || street_name || flat_type IS NOT NULL THEN unit_price END AS as_peer
    FROM unit_priced_sales
)
WINDOW year_before AS (
    PARTITION BY town, street_name, flat_type ORDER BY date
    RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
