-- Each local authority that lies in a listed region.
SELECT nullif(local_authority_ons_code, '') AS authority_code,
       try_cast(local_authority_id AS INT) AS region_auth_id,
       try_cast(region_id AS INT) AS region_id,
       nullif(region_name, '') AS region_name,
       nullif(local_authority_name, '') AS local_authority_name
FROM local_authorities JOIN traffic_regions USING (region_ons_code)
WHERE region_ons_code <> ''
