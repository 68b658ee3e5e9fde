WITH s0 AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Visit'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'visit_source_value') AS visit_source_value,
    min(v) FILTER (WHERE field_name = 'person_id') AS person_id,
    min(v) FILTER (WHERE field_name = 'visit_occurrence_id') AS visit_occurrence_id,
    min(v) FILTER (WHERE field_name = 'visit_source_concept_id') AS visit_source_concept_id,
    min(v) FILTER (WHERE field_name = 'preceding_visit_occurrence_id') AS preceding_visit_occurrence_id,
    min(v) FILTER (WHERE field_name = 'discharge_to_concept_id') AS discharge_to_concept_id,
    min(v) FILTER (WHERE field_name = 'admitting_source_concept_id') AS admitting_source_concept_id,
    min(v) FILTER (WHERE field_name = 'care_site_id') AS care_site_id,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'visit_concept_id') AS visit_concept_id,
    min(v) FILTER (WHERE field_name = 'visit_start_date') AS visit_start_date,
    min(v) FILTER (WHERE field_name = 'visit_start_datetime') AS visit_start_datetime,
    min(v) FILTER (WHERE field_name = 'visit_end_date') AS visit_end_date,
    min(v) FILTER (WHERE field_name = 'visit_end_datetime') AS visit_end_datetime,
    min(v) FILTER (WHERE field_name = 'visit_type_concept_id') AS visit_type_concept_id,
    min(v) FILTER (WHERE field_name = 'admitting_source_value') AS admitting_source_value,
    min(v) FILTER (WHERE field_name = 'discharge_to_source_value') AS discharge_to_source_value,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(visit_source_value AS VARCHAR) AS visit_source_value,
  CAST(CASE WHEN regexp_matches(person_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(person_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(person_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS person_id,
  CAST(CASE WHEN regexp_matches(visit_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_occurrence_id,
  CAST(CASE WHEN regexp_matches(visit_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS visit_source_concept_id,
  CAST(CASE WHEN regexp_matches(preceding_visit_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(preceding_visit_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(preceding_visit_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS preceding_visit_occurrence_id,
  CAST(CASE WHEN regexp_matches(discharge_to_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(discharge_to_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(discharge_to_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS discharge_to_concept_id,
  CAST(CASE WHEN regexp_matches(admitting_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(admitting_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(admitting_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS admitting_source_concept_id,
  CAST(CASE WHEN regexp_matches(care_site_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS care_site_id,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(CASE WHEN regexp_matches(visit_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS visit_concept_id,
  CAST(CASE WHEN regexp_matches(visit_start_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(visit_start_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS visit_start_date,
  CAST(CASE WHEN regexp_matches(visit_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(visit_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(visit_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(visit_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(visit_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS visit_start_datetime,
  CAST(CASE WHEN regexp_matches(visit_end_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(visit_end_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS visit_end_date,
  CAST(CASE WHEN regexp_matches(visit_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(visit_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(visit_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(visit_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(visit_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS visit_end_datetime,
  CAST(CASE WHEN regexp_matches(visit_type_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_type_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_type_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS visit_type_concept_id,
  CAST(admitting_source_value AS VARCHAR) AS admitting_source_value,
  CAST(discharge_to_source_value AS VARCHAR) AS discharge_to_source_value,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY visit_occurrence_id
    ORDER BY -(CASE WHEN (visit_concept_id IS NOT NULL AND visit_concept_id <> -1) THEN 1 ELSE 0 END) ASC, visit_source_value ASC NULLS LAST, person_id ASC NULLS LAST, visit_occurrence_id ASC NULLS LAST, visit_source_concept_id ASC NULLS LAST, preceding_visit_occurrence_id ASC NULLS LAST, discharge_to_concept_id ASC NULLS LAST, admitting_source_concept_id ASC NULLS LAST, care_site_id ASC NULLS LAST, provider_id ASC NULLS LAST, visit_concept_id ASC NULLS LAST, visit_start_date ASC NULLS LAST, visit_start_datetime ASC NULLS LAST, visit_end_date ASC NULLS LAST, visit_end_datetime ASC NULLS LAST, visit_type_concept_id ASC NULLS LAST, admitting_source_value ASC NULLS LAST, discharge_to_source_value ASC NULLS LAST, cfg_name ASC NULLS LAST, data_partner_id ASC NULLS LAST, filename ASC NULLS LAST
  ) AS rn
  FROM s0
)
SELECT visit_source_value, person_id, visit_occurrence_id, visit_source_concept_id, preceding_visit_occurrence_id, discharge_to_concept_id, admitting_source_concept_id, care_site_id, provider_id, visit_concept_id, visit_start_date, visit_start_datetime, visit_end_date, visit_end_datetime, visit_type_concept_id, admitting_source_value, discharge_to_source_value, cfg_name, data_partner_id, filename
FROM ranked WHERE rn = 1
