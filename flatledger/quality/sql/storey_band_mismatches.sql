SELECT storey_range, row_count, low AS storey_range_min, high AS storey_range_max,
       array(SELECT DISTINCT storey_id FROM storeys b
             WHERE storey_id IS NOT NULL AND b.low = u.low ORDER BY 1) AS joined_ids,
       array(SELECT DISTINCT storey_id FROM storeys b
             WHERE storey_id IS NOT NULL AND b.low <= b.high AND u.low <= u.high
               AND b.low <= u.high AND u.low <= b.high ORDER BY 1) AS overlapping_ids
FROM (
    SELECT storey_range, low, high, count(*) AS row_count
    FROM today ANTI JOIN storeys USING (storey_range)
    WHERE storey_range IS NOT NULL
    GROUP BY ALL
) u
