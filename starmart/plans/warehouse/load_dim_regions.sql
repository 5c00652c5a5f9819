-- uses: areas
SELECT region_auth_id, region_id, region_name, local_authority_name, authority_code AS local_authority_ons_code
FROM areas
