WITH RECURSIVE versions AS (
    SELECT DISTINCT row_md5sum,
           min(snapshot_date) OVER (PARTITION BY row_md5sum) AS first_seen,
           max(snapshot_date) OVER (PARTITION BY row_md5sum) AS last_seen,
           list_transform([month, town, flat_type, block, street_name],
                          lambda text: coalesce(text, '')) AS sale,
           list_transform([storey_range, floor_area_sqm, flat_model, lease_commence_date,
                           remaining_lease, resale_price],
                          lambda text: coalesce(text, '')) AS details
    FROM archive
),
links AS (
    SELECT DISTINCT a.row_md5sum AS one, b.row_md5sum AS other
    FROM versions a JOIN versions b USING (sale)
    WHERE (b.first_seen > a.last_seen OR a.first_seen > b.last_seen)
      AND len(list_filter(range(1, 7), lambda i: a.details[i] != b.details[i])) = 1
),
reachable AS (
    FROM links
    UNION
    SELECT r.one, l.other FROM reachable r JOIN links l ON r.other = l.one
)
SELECT row_md5sum, first_seen, last_seen,
       min(other) AS chain_id, count(DISTINCT other) AS chain_size
FROM versions JOIN reachable ON row_md5sum = one
GROUP BY ALL
