SELECT cells_per_degree, CAST(floor(lat * cells_per_degree) AS INTEGER) AS cell_row,
       CAST(floor(lon * cells_per_degree) AS INTEGER) AS cell_col, count(*) AS orders,
       count(DISTINCT user_id) AS customers,
       CAST(ifnull(sum(total_amount), 0) AS DECIMAL(18, 2)) AS revenue
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM ({{demand_orders}}))
GROUP BY ALL
