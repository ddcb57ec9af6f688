SELECT row_md5sum, count(DISTINCT texts) AS variants,
       CASE WHEN count(DISTINCT list_transform(texts, lambda text: coalesce(text, ''))) = 1
            THEN 'null_or_empty' ELSE 'separator' END AS cause
FROM (
    SELECT row_md5sum,
           [month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
            lease_commence_date, remaining_lease, resale_price] AS texts
    FROM published WHERE feed != 'downloads'
)
GROUP BY row_md5sum
HAVING variants > 1
