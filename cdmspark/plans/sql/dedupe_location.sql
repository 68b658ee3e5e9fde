WITH s0 AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Location'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'location_id') AS location_id,
    min(v) FILTER (WHERE field_name = 'address_1') AS address_1,
    min(v) FILTER (WHERE field_name = 'address_2') AS address_2,
    min(v) FILTER (WHERE field_name = 'city') AS city,
    min(v) FILTER (WHERE field_name = 'state') AS state,
    min(v) FILTER (WHERE field_name = 'zip') AS zip,
    min(v) FILTER (WHERE field_name = 'county') AS county,
    min(v) FILTER (WHERE field_name = 'location_source_value') AS location_source_value,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(location_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(location_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(location_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS location_id,
  CAST(address_1 AS VARCHAR) AS address_1,
  CAST(address_2 AS VARCHAR) AS address_2,
  CAST(city AS VARCHAR) AS city,
  CAST(state AS VARCHAR) AS state,
  CAST(zip AS VARCHAR) AS zip,
  CAST(county AS VARCHAR) AS county,
  CAST(location_source_value AS VARCHAR) AS location_source_value,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
)
SELECT location_id, address_1, address_2, city, state, zip, county, location_source_value, cfg_name, data_partner_id, min(filename) AS filename
FROM s0
GROUP BY location_id, address_1, address_2, city, state, zip, county, location_source_value, cfg_name, data_partner_id
