SELECT DISTINCT count_point_id, nullif(COLUMNS(* EXCLUDE (count_point_id, delivered_on)), '')
FROM traffic_counts
