WITH src AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Provider'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'year_of_birth') AS year_of_birth,
    min(v) FILTER (WHERE field_name = 'care_site_id') AS care_site_id,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'provider_name') AS provider_name,
    min(v) FILTER (WHERE field_name = 'npi') AS npi,
    min(v) FILTER (WHERE field_name = 'dea') AS dea,
    min(v) FILTER (WHERE field_name = 'specialty_concept_id') AS specialty_concept_id,
    min(v) FILTER (WHERE field_name = 'gender_concept_id') AS gender_concept_id,
    min(v) FILTER (WHERE field_name = 'provider_source_value') AS provider_source_value,
    min(v) FILTER (WHERE field_name = 'specialty_source_value') AS specialty_source_value,
    min(v) FILTER (WHERE field_name = 'specialty_source_concept_id') AS specialty_source_concept_id,
    min(v) FILTER (WHERE field_name = 'gender_source_value') AS gender_source_value,
    min(v) FILTER (WHERE field_name = 'gender_source_concept_id') AS gender_source_concept_id,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(year_of_birth, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(year_of_birth, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(year_of_birth, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS year_of_birth,
  CAST(CASE WHEN regexp_matches(care_site_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS care_site_id,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(provider_name AS VARCHAR) AS provider_name,
  CAST(npi AS VARCHAR) AS npi,
  CAST(dea AS VARCHAR) AS dea,
  CAST(CASE WHEN regexp_matches(specialty_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(specialty_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(specialty_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS specialty_concept_id,
  CAST(CASE WHEN regexp_matches(gender_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(gender_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(gender_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS gender_concept_id,
  CAST(provider_source_value AS VARCHAR) AS provider_source_value,
  CAST(specialty_source_value AS VARCHAR) AS specialty_source_value,
  CAST(CASE WHEN regexp_matches(specialty_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(specialty_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(specialty_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS specialty_source_concept_id,
  CAST(gender_source_value AS VARCHAR) AS gender_source_value,
  CAST(CASE WHEN regexp_matches(gender_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(gender_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(gender_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS gender_source_concept_id,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
s AS (SELECT * FROM src WHERE provider_id IS NOT NULL)
SELECT DISTINCT s.provider_id, s.provider_name, s.npi, s.dea, s.specialty_concept_id, s.care_site_id, s.year_of_birth, s.gender_concept_id, s.provider_source_value, s.specialty_source_value, s.specialty_source_concept_id, s.gender_source_value, s.gender_source_concept_id, s.data_partner_id, c0.concept_name AS specialty_source_concept_name, c1.concept_name AS gender_source_concept_name, c2.concept_name AS gender_concept_name, c3.concept_name AS specialty_concept_name
FROM s
LEFT JOIN concept c0 ON c0.concept_id = s.specialty_source_concept_id
LEFT JOIN concept c1 ON c1.concept_id = s.gender_source_concept_id
LEFT JOIN concept c2 ON c2.concept_id = s.gender_concept_id
LEFT JOIN concept c3 ON c3.concept_id = s.specialty_concept_id
