-- Every fact row with its region and its time.
-- uses: load_fact, load_dim_time, load_dim_regions
SELECT *, year || '-' || month AS particular_month
FROM load_fact JOIN load_dim_time USING (timestamp_id) JOIN load_dim_regions USING (region_auth_id)
