SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows, count(DISTINCT sales_id) AS distinct_sales_ids,
       count(DISTINCT source_file) AS files, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM sales_feed GROUP BY 1
