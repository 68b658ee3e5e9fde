WITH s0 AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Condition'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'condition_occurrence_id') AS condition_occurrence_id,
    min(v) FILTER (WHERE field_name = 'person_id') AS person_id,
    min(v) FILTER (WHERE field_name = 'condition_concept_id') AS condition_concept_id,
    min(v) FILTER (WHERE field_name = 'condition_start_date') AS condition_start_date,
    min(v) FILTER (WHERE field_name = 'condition_start_datetime') AS condition_start_datetime,
    min(v) FILTER (WHERE field_name = 'condition_end_date') AS condition_end_date,
    min(v) FILTER (WHERE field_name = 'condition_end_datetime') AS condition_end_datetime,
    min(v) FILTER (WHERE field_name = 'condition_type_concept_id') AS condition_type_concept_id,
    min(v) FILTER (WHERE field_name = 'condition_status_concept_id') AS condition_status_concept_id,
    min(v) FILTER (WHERE field_name = 'stop_reason') AS stop_reason,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'visit_occurrence_id') AS visit_occurrence_id,
    min(v) FILTER (WHERE field_name = 'visit_detail_id') AS visit_detail_id,
    min(v) FILTER (WHERE field_name = 'condition_source_value') AS condition_source_value,
    min(v) FILTER (WHERE field_name = 'condition_source_concept_id') AS condition_source_concept_id,
    min(v) FILTER (WHERE field_name = 'condition_status_source_value') AS condition_status_source_value,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(condition_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(condition_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(condition_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS condition_occurrence_id,
  CAST(CASE WHEN regexp_matches(person_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(person_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(person_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS person_id,
  CAST(CASE WHEN regexp_matches(condition_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(condition_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(condition_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS condition_concept_id,
  CAST(CASE WHEN regexp_matches(condition_start_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(condition_start_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS condition_start_date,
  CAST(CASE WHEN regexp_matches(condition_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(condition_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(condition_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(condition_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(condition_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS condition_start_datetime,
  CAST(CASE WHEN regexp_matches(condition_end_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(condition_end_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS condition_end_date,
  CAST(CASE WHEN regexp_matches(condition_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(condition_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(condition_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(condition_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(condition_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS condition_end_datetime,
  CAST(CASE WHEN regexp_matches(condition_type_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(condition_type_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(condition_type_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS condition_type_concept_id,
  CAST(CASE WHEN regexp_matches(condition_status_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(condition_status_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(condition_status_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS condition_status_concept_id,
  CAST(stop_reason AS VARCHAR) AS stop_reason,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(CASE WHEN regexp_matches(visit_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_occurrence_id,
  CAST(CASE WHEN regexp_matches(visit_detail_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_detail_id,
  CAST(condition_source_value AS VARCHAR) AS condition_source_value,
  CAST(CASE WHEN regexp_matches(condition_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(condition_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(condition_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS condition_source_concept_id,
  CAST(condition_status_source_value AS VARCHAR) AS condition_status_source_value,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY condition_occurrence_id, person_id, condition_concept_id, condition_start_date, condition_source_value, filename
    ORDER BY -(CASE WHEN (visit_occurrence_id IS NOT NULL AND visit_occurrence_id <> -1) THEN 1 ELSE 0 END) ASC, condition_occurrence_id ASC NULLS LAST, person_id ASC NULLS LAST, condition_concept_id ASC NULLS LAST, condition_start_date ASC NULLS LAST, condition_start_datetime ASC NULLS LAST, condition_end_date ASC NULLS LAST, condition_end_datetime ASC NULLS LAST, condition_type_concept_id ASC NULLS LAST, condition_status_concept_id ASC NULLS LAST, stop_reason ASC NULLS LAST, provider_id ASC NULLS LAST, visit_occurrence_id ASC NULLS LAST, visit_detail_id ASC NULLS LAST, condition_source_value ASC NULLS LAST, condition_source_concept_id ASC NULLS LAST, condition_status_source_value ASC NULLS LAST, cfg_name ASC NULLS LAST, data_partner_id ASC NULLS LAST, filename ASC NULLS LAST
  ) AS rn
  FROM s0
)
SELECT condition_occurrence_id, person_id, condition_concept_id, condition_start_date, condition_start_datetime, condition_end_date, condition_end_datetime, condition_type_concept_id, condition_status_concept_id, stop_reason, provider_id, visit_occurrence_id, visit_detail_id, condition_source_value, condition_source_concept_id, condition_status_source_value, cfg_name, data_partner_id, filename
FROM ranked WHERE rn = 1
