WITH s0 AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Observation'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'visit_detail_id') AS visit_detail_id,
    min(v) FILTER (WHERE field_name = 'visit_occurrence_id') AS visit_occurrence_id,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'value_as_number') AS value_as_number,
    min(v) FILTER (WHERE field_name = 'person_id') AS person_id,
    min(v) FILTER (WHERE field_name = 'observation_id') AS observation_id,
    min(v) FILTER (WHERE field_name = 'observation_concept_id') AS observation_concept_id,
    min(v) FILTER (WHERE field_name = 'observation_source_value') AS observation_source_value,
    min(v) FILTER (WHERE field_name = 'observation_source_concept_id') AS observation_source_concept_id,
    min(v) FILTER (WHERE field_name = 'observation_date') AS observation_date,
    min(v) FILTER (WHERE field_name = 'observation_datetime') AS observation_datetime,
    min(v) FILTER (WHERE field_name = 'observation_type_concept_id') AS observation_type_concept_id,
    min(v) FILTER (WHERE field_name = 'value_as_string') AS value_as_string,
    min(v) FILTER (WHERE field_name = 'value_as_concept_id') AS value_as_concept_id,
    min(v) FILTER (WHERE field_name = 'qualifier_concept_id') AS qualifier_concept_id,
    min(v) FILTER (WHERE field_name = 'qualifier_source_value') AS qualifier_source_value,
    min(v) FILTER (WHERE field_name = 'unit_concept_id') AS unit_concept_id,
    min(v) FILTER (WHERE field_name = 'unit_source_value') AS unit_source_value,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(visit_detail_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_detail_id,
  CAST(CASE WHEN regexp_matches(visit_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_occurrence_id,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(CASE WHEN regexp_matches(value_as_number, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$') THEN TRY_CAST(regexp_extract(value_as_number, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) END AS DOUBLE) AS value_as_number,
  CAST(CASE WHEN regexp_matches(person_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(person_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(person_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS person_id,
  CAST(CASE WHEN regexp_matches(observation_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(observation_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(observation_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS observation_id,
  CAST(CASE WHEN regexp_matches(observation_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(observation_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(observation_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS observation_concept_id,
  CAST(observation_source_value AS VARCHAR) AS observation_source_value,
  CAST(CASE WHEN regexp_matches(observation_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(observation_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(observation_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS observation_source_concept_id,
  CAST(CASE WHEN regexp_matches(observation_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(observation_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS observation_date,
  CAST(CASE WHEN regexp_matches(observation_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(observation_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(observation_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(observation_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(observation_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS observation_datetime,
  CAST(CASE WHEN regexp_matches(observation_type_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(observation_type_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(observation_type_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS observation_type_concept_id,
  CAST(value_as_string AS VARCHAR) AS value_as_string,
  CAST(CASE WHEN regexp_matches(value_as_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(value_as_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(value_as_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS value_as_concept_id,
  CAST(CASE WHEN regexp_matches(qualifier_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(qualifier_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(qualifier_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS qualifier_concept_id,
  CAST(qualifier_source_value AS VARCHAR) AS qualifier_source_value,
  CAST(CASE WHEN regexp_matches(unit_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(unit_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(unit_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS unit_concept_id,
  CAST(unit_source_value AS VARCHAR) AS unit_source_value,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY observation_id, person_id, provider_id, observation_date, filename
    ORDER BY -(CASE WHEN (visit_occurrence_id IS NOT NULL AND visit_occurrence_id <> -1) THEN 1 ELSE 0 END + CASE WHEN (observation_datetime IS NOT NULL) THEN 1 ELSE 0 END + CASE WHEN (observation_source_value IS NOT NULL AND observation_source_value <> '') THEN 1 ELSE 0 END) ASC, visit_detail_id ASC NULLS LAST, visit_occurrence_id ASC NULLS LAST, provider_id ASC NULLS LAST, value_as_number ASC NULLS LAST, person_id ASC NULLS LAST, observation_id ASC NULLS LAST, observation_concept_id ASC NULLS LAST, observation_source_value ASC NULLS LAST, observation_source_concept_id ASC NULLS LAST, observation_date ASC NULLS LAST, observation_datetime ASC NULLS LAST, observation_type_concept_id ASC NULLS LAST, value_as_string ASC NULLS LAST, value_as_concept_id ASC NULLS LAST, qualifier_concept_id ASC NULLS LAST, qualifier_source_value ASC NULLS LAST, unit_concept_id ASC NULLS LAST, unit_source_value ASC NULLS LAST, cfg_name ASC NULLS LAST, data_partner_id ASC NULLS LAST, filename ASC NULLS LAST
  ) AS rn
  FROM s0
)
SELECT visit_detail_id, visit_occurrence_id, provider_id, value_as_number, person_id, observation_id, observation_concept_id, observation_source_value, observation_source_concept_id, observation_date, observation_datetime, observation_type_concept_id, value_as_string, value_as_concept_id, qualifier_concept_id, qualifier_source_value, unit_concept_id, unit_source_value, cfg_name, data_partner_id, filename
FROM ranked WHERE rn = 1
