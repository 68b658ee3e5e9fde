WITH s0 AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Device'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'visit_detail_id') AS visit_detail_id,
    min(v) FILTER (WHERE field_name = 'visit_occurrence_id') AS visit_occurrence_id,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'person_id') AS person_id,
    min(v) FILTER (WHERE field_name = 'device_exposure_id') AS device_exposure_id,
    min(v) FILTER (WHERE field_name = 'device_concept_id') AS device_concept_id,
    min(v) FILTER (WHERE field_name = 'device_exposure_start_date') AS device_exposure_start_date,
    min(v) FILTER (WHERE field_name = 'device_exposure_start_datetime') AS device_exposure_start_datetime,
    min(v) FILTER (WHERE field_name = 'device_exposure_end_date') AS device_exposure_end_date,
    min(v) FILTER (WHERE field_name = 'device_exposure_end_datetime') AS device_exposure_end_datetime,
    min(v) FILTER (WHERE field_name = 'device_type_concept_id') AS device_type_concept_id,
    min(v) FILTER (WHERE field_name = 'unique_device_id') AS unique_device_id,
    min(v) FILTER (WHERE field_name = 'quantity') AS quantity,
    min(v) FILTER (WHERE field_name = 'device_source_value') AS device_source_value,
    min(v) FILTER (WHERE field_name = 'device_source_concept_id') AS device_source_concept_id,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(visit_detail_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_detail_id,
  CAST(CASE WHEN regexp_matches(visit_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_occurrence_id,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(CASE WHEN regexp_matches(person_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(person_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(person_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS person_id,
  CAST(CASE WHEN regexp_matches(device_exposure_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(device_exposure_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(device_exposure_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS device_exposure_id,
  CAST(CASE WHEN regexp_matches(device_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(device_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(device_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS device_concept_id,
  CAST(CASE WHEN regexp_matches(device_exposure_start_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(device_exposure_start_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS device_exposure_start_date,
  CAST((CASE WHEN regexp_matches(device_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(device_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(device_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(device_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(device_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END) - to_minutes(CASE WHEN regexp_matches(device_exposure_start_datetime, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*([+-])(\d{2}):?(\d{2})\s*$') THEN (CASE WHEN regexp_extract(device_exposure_start_datetime, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*([+-])(\d{2}):?(\d{2})\s*$', 1) = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract(device_exposure_start_datetime, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*([+-])(\d{2}):?(\d{2})\s*$', 2) AS INTEGER) * 60 + CAST(regexp_extract(device_exposure_start_datetime, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*([+-])(\d{2}):?(\d{2})\s*$', 3) AS INTEGER)) ELSE 0 END) AS TIMESTAMP) AS device_exposure_start_datetime,
  CAST(CASE WHEN regexp_matches(device_exposure_end_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(device_exposure_end_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS device_exposure_end_date,
  CAST((CASE WHEN regexp_matches(device_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(device_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(device_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(device_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(device_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END) - to_minutes(CASE WHEN regexp_matches(device_exposure_end_datetime, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*([+-])(\d{2}):?(\d{2})\s*$') THEN (CASE WHEN regexp_extract(device_exposure_end_datetime, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*([+-])(\d{2}):?(\d{2})\s*$', 1) = '-' THEN -1 ELSE 1 END) * (CAST(regexp_extract(device_exposure_end_datetime, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*([+-])(\d{2}):?(\d{2})\s*$', 2) AS INTEGER) * 60 + CAST(regexp_extract(device_exposure_end_datetime, '^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*([+-])(\d{2}):?(\d{2})\s*$', 3) AS INTEGER)) ELSE 0 END) AS TIMESTAMP) AS device_exposure_end_datetime,
  CAST(CASE WHEN regexp_matches(device_type_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(device_type_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(device_type_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS device_type_concept_id,
  CAST(unique_device_id AS VARCHAR) AS unique_device_id,
  CAST(CASE WHEN regexp_matches(quantity, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(quantity, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(quantity, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS quantity,
  CAST(device_source_value AS VARCHAR) AS device_source_value,
  CAST(CASE WHEN regexp_matches(device_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(device_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(device_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS device_source_concept_id,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY device_exposure_id, person_id, device_concept_id, device_exposure_start_date, filename
    ORDER BY -(CASE WHEN (visit_occurrence_id IS NOT NULL AND visit_occurrence_id <> -1) THEN 1 ELSE 0 END + CASE WHEN (device_source_value IS NOT NULL AND device_source_value <> '') THEN 1 ELSE 0 END) ASC, visit_detail_id ASC NULLS LAST, visit_occurrence_id ASC NULLS LAST, provider_id ASC NULLS LAST, person_id ASC NULLS LAST, device_exposure_id ASC NULLS LAST, device_concept_id ASC NULLS LAST, device_exposure_start_date ASC NULLS LAST, device_exposure_start_datetime ASC NULLS LAST, device_exposure_end_date ASC NULLS LAST, device_exposure_end_datetime ASC NULLS LAST, device_type_concept_id ASC NULLS LAST, unique_device_id ASC NULLS LAST, quantity ASC NULLS LAST, device_source_value ASC NULLS LAST, device_source_concept_id ASC NULLS LAST, cfg_name ASC NULLS LAST, data_partner_id ASC NULLS LAST, filename ASC NULLS LAST
  ) AS rn
  FROM s0
)
SELECT visit_detail_id, visit_occurrence_id, provider_id, person_id, device_exposure_id, device_concept_id, device_exposure_start_date, device_exposure_start_datetime, device_exposure_end_date, device_exposure_end_datetime, device_type_concept_id, unique_device_id, quantity, device_source_value, device_source_concept_id, cfg_name, data_partner_id, filename
FROM ranked WHERE rn = 1
