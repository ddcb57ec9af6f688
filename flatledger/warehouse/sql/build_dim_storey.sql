SELECT storey_id, storey_range, low AS storey_range_min, high AS storey_range_max, storey_category
FROM storeys
