WITH s0 AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Measurement'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'measurement_id') AS measurement_id,
    min(v) FILTER (WHERE field_name = 'person_id') AS person_id,
    min(v) FILTER (WHERE field_name = 'measurement_concept_id') AS measurement_concept_id,
    min(v) FILTER (WHERE field_name = 'measurement_date') AS measurement_date,
    min(v) FILTER (WHERE field_name = 'measurement_datetime') AS measurement_datetime,
    min(v) FILTER (WHERE field_name = 'measurement_time') AS measurement_time,
    min(v) FILTER (WHERE field_name = 'measurement_type_concept_id') AS measurement_type_concept_id,
    min(v) FILTER (WHERE field_name = 'operator_concept_id') AS operator_concept_id,
    min(v) FILTER (WHERE field_name = 'value_as_number') AS value_as_number,
    min(v) FILTER (WHERE field_name = 'value_as_concept_id') AS value_as_concept_id,
    min(v) FILTER (WHERE field_name = 'unit_concept_id') AS unit_concept_id,
    min(v) FILTER (WHERE field_name = 'range_low') AS range_low,
    min(v) FILTER (WHERE field_name = 'range_high') AS range_high,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'visit_occurrence_id') AS visit_occurrence_id,
    min(v) FILTER (WHERE field_name = 'visit_detail_id') AS visit_detail_id,
    min(v) FILTER (WHERE field_name = 'measurement_source_value') AS measurement_source_value,
    min(v) FILTER (WHERE field_name = 'measurement_source_concept_id') AS measurement_source_concept_id,
    min(v) FILTER (WHERE field_name = 'unit_source_value') AS unit_source_value,
    min(v) FILTER (WHERE field_name = 'value_source_value') AS value_source_value,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(measurement_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(measurement_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(measurement_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS measurement_id,
  CAST(CASE WHEN regexp_matches(person_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(person_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(person_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS person_id,
  CAST(CASE WHEN regexp_matches(measurement_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(measurement_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(measurement_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS measurement_concept_id,
  CAST(CASE WHEN regexp_matches(measurement_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(measurement_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS measurement_date,
  CAST(CASE WHEN regexp_matches(measurement_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(measurement_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(measurement_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(measurement_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(measurement_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS measurement_datetime,
  CAST(measurement_time AS VARCHAR) AS measurement_time,
  CAST(CASE WHEN regexp_matches(measurement_type_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(measurement_type_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(measurement_type_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS measurement_type_concept_id,
  CAST(CASE WHEN regexp_matches(operator_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(operator_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(operator_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS operator_concept_id,
  CAST(CASE WHEN regexp_matches(value_as_number, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$') THEN TRY_CAST(regexp_extract(value_as_number, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END AS DOUBLE) AS value_as_number,
  CAST(CASE WHEN regexp_matches(value_as_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(value_as_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(value_as_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS value_as_concept_id,
  CAST(CASE WHEN regexp_matches(unit_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(unit_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(unit_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS unit_concept_id,
  CAST(CASE WHEN regexp_matches(range_low, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$') THEN TRY_CAST(regexp_extract(range_low, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS FLOAT) END AS FLOAT) AS range_low,
  CAST(CASE WHEN regexp_matches(range_high, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$') THEN TRY_CAST(regexp_extract(range_high, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS FLOAT) END AS FLOAT) AS range_high,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(CASE WHEN regexp_matches(visit_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_occurrence_id,
  CAST(CASE WHEN regexp_matches(visit_detail_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_detail_id,
  CAST(measurement_source_value AS VARCHAR) AS measurement_source_value,
  CAST(CASE WHEN regexp_matches(measurement_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(measurement_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(measurement_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS measurement_source_concept_id,
  CAST(unit_source_value AS VARCHAR) AS unit_source_value,
  CAST(value_source_value AS VARCHAR) AS value_source_value,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY measurement_id, person_id, provider_id, measurement_date, measurement_datetime, filename
    ORDER BY -(CASE WHEN (visit_occurrence_id IS NOT NULL AND visit_occurrence_id <> -1) THEN 1 ELSE 0 END + CASE WHEN (measurement_source_value IS NOT NULL AND measurement_source_value <> '') THEN 1 ELSE 0 END) ASC, measurement_id ASC NULLS LAST, person_id ASC NULLS LAST, measurement_concept_id ASC NULLS LAST, measurement_date ASC NULLS LAST, measurement_datetime ASC NULLS LAST, measurement_time ASC NULLS LAST, measurement_type_concept_id ASC NULLS LAST, operator_concept_id ASC NULLS LAST, value_as_number ASC NULLS LAST, value_as_concept_id ASC NULLS LAST, unit_concept_id ASC NULLS LAST, range_low ASC NULLS LAST, range_high ASC NULLS LAST, provider_id ASC NULLS LAST, visit_occurrence_id ASC NULLS LAST, visit_detail_id ASC NULLS LAST, measurement_source_value ASC NULLS LAST, measurement_source_concept_id ASC NULLS LAST, unit_source_value ASC NULLS LAST, value_source_value ASC NULLS LAST, cfg_name ASC NULLS LAST, data_partner_id ASC NULLS LAST, filename ASC NULLS LAST
  ) AS rn
  FROM s0
)
SELECT measurement_id, person_id, measurement_concept_id, measurement_date, measurement_datetime, measurement_time, measurement_type_concept_id, operator_concept_id, value_as_number, value_as_concept_id, unit_concept_id, range_low, range_high, provider_id, visit_occurrence_id, visit_detail_id, measurement_source_value, measurement_source_concept_id, unit_source_value, value_source_value, cfg_name, data_partner_id, filename
FROM ranked WHERE rn = 1
