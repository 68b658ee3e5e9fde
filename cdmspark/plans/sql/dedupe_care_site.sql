WITH s0 AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Care_Site'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'location_id') AS location_id,
    min(v) FILTER (WHERE field_name = 'care_site_id') AS care_site_id,
    min(v) FILTER (WHERE field_name = 'care_site_name') AS care_site_name,
    min(v) FILTER (WHERE field_name = 'place_of_service_concept_id') AS place_of_service_concept_id,
    min(v) FILTER (WHERE field_name = 'care_site_source_value') AS care_site_source_value,
    min(v) FILTER (WHERE field_name = 'place_of_service_source_value') AS place_of_service_source_value,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(location_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(location_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(location_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS location_id,
  CAST(CASE WHEN regexp_matches(care_site_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS care_site_id,
  CAST(care_site_name AS VARCHAR) AS care_site_name,
  CAST(CASE WHEN regexp_matches(place_of_service_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(place_of_service_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(place_of_service_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS place_of_service_concept_id,
  CAST(care_site_source_value AS VARCHAR) AS care_site_source_value,
  CAST(place_of_service_source_value AS VARCHAR) AS place_of_service_source_value,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
)
SELECT location_id, care_site_id, care_site_name, place_of_service_concept_id, care_site_source_value, place_of_service_source_value, cfg_name, data_partner_id, min(filename) AS filename
FROM s0
GROUP BY location_id, care_site_id, care_site_name, place_of_service_concept_id, care_site_source_value, place_of_service_source_value, cfg_name, data_partner_id
