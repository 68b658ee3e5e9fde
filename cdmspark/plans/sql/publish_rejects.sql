WITH s0_person AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Person'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'person_id') AS person_id,
    min(v) FILTER (WHERE field_name = 'gender_concept_id') AS gender_concept_id,
    min(v) FILTER (WHERE field_name = 'year_of_birth') AS year_of_birth,
    min(v) FILTER (WHERE field_name = 'month_of_birth') AS month_of_birth,
    min(v) FILTER (WHERE field_name = 'day_of_birth') AS day_of_birth,
    min(v) FILTER (WHERE field_name = 'birth_datetime') AS birth_datetime,
    min(v) FILTER (WHERE field_name = 'race_concept_id') AS race_concept_id,
    min(v) FILTER (WHERE field_name = 'ethnicity_concept_id') AS ethnicity_concept_id,
    min(v) FILTER (WHERE field_name = 'location_id') AS location_id,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'care_site_id') AS care_site_id,
    min(v) FILTER (WHERE field_name = 'person_source_value') AS person_source_value,
    min(v) FILTER (WHERE field_name = 'gender_source_value') AS gender_source_value,
    min(v) FILTER (WHERE field_name = 'gender_source_concept_id') AS gender_source_concept_id,
    min(v) FILTER (WHERE field_name = 'race_source_value') AS race_source_value,
    min(v) FILTER (WHERE field_name = 'race_source_concept_id') AS race_source_concept_id,
    min(v) FILTER (WHERE field_name = 'ethnicity_source_value') AS ethnicity_source_value,
    min(v) FILTER (WHERE field_name = 'ethnicity_source_concept_id') AS ethnicity_source_concept_id,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(person_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(person_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(person_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS person_id,
  CAST(CASE WHEN regexp_matches(gender_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(gender_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(gender_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS gender_concept_id,
  CAST(CASE WHEN regexp_matches(year_of_birth, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(year_of_birth, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(year_of_birth, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS year_of_birth,
  CAST(CASE WHEN regexp_matches(month_of_birth, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(month_of_birth, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(month_of_birth, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS month_of_birth,
  CAST(CASE WHEN regexp_matches(day_of_birth, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(day_of_birth, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(day_of_birth, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS day_of_birth,
  CAST(CASE WHEN regexp_matches(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS birth_datetime,
  CAST(CASE WHEN regexp_matches(race_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(race_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(race_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS race_concept_id,
  CAST(CASE WHEN regexp_matches(ethnicity_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(ethnicity_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(ethnicity_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS ethnicity_concept_id,
  CAST(CASE WHEN regexp_matches(location_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(location_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(location_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS location_id,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(CASE WHEN regexp_matches(care_site_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS care_site_id,
  CAST(person_source_value AS VARCHAR) AS person_source_value,
  CAST(gender_source_value AS VARCHAR) AS gender_source_value,
  CAST(CASE WHEN regexp_matches(gender_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(gender_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(gender_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS gender_source_concept_id,
  CAST(race_source_value AS VARCHAR) AS race_source_value,
  CAST(CASE WHEN regexp_matches(race_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(race_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(race_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS race_source_concept_id,
  CAST(ethnicity_source_value AS VARCHAR) AS ethnicity_source_value,
  CAST(CASE WHEN regexp_matches(ethnicity_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(ethnicity_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(ethnicity_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS ethnicity_source_concept_id,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
s0_visit_occurrence AS (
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
s0_condition_occurrence AS (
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
s0_drug_exposure AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Drug'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'visit_detail_id') AS visit_detail_id,
    min(v) FILTER (WHERE field_name = 'sig') AS sig,
    min(v) FILTER (WHERE field_name = 'verbatim_end_date') AS verbatim_end_date,
    min(v) FILTER (WHERE field_name = 'visit_occurrence_id') AS visit_occurrence_id,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'days_supply') AS days_supply,
    min(v) FILTER (WHERE field_name = 'quantity') AS quantity,
    min(v) FILTER (WHERE field_name = 'person_id') AS person_id,
    min(v) FILTER (WHERE field_name = 'drug_exposure_id') AS drug_exposure_id,
    min(v) FILTER (WHERE field_name = 'drug_concept_id') AS drug_concept_id,
    min(v) FILTER (WHERE field_name = 'drug_exposure_start_date') AS drug_exposure_start_date,
    min(v) FILTER (WHERE field_name = 'drug_exposure_start_datetime') AS drug_exposure_start_datetime,
    min(v) FILTER (WHERE field_name = 'drug_exposure_end_date') AS drug_exposure_end_date,
    min(v) FILTER (WHERE field_name = 'drug_exposure_end_datetime') AS drug_exposure_end_datetime,
    min(v) FILTER (WHERE field_name = 'drug_type_concept_id') AS drug_type_concept_id,
    min(v) FILTER (WHERE field_name = 'stop_reason') AS stop_reason,
    min(v) FILTER (WHERE field_name = 'refills') AS refills,
    min(v) FILTER (WHERE field_name = 'route_concept_id') AS route_concept_id,
    min(v) FILTER (WHERE field_name = 'lot_number') AS lot_number,
    min(v) FILTER (WHERE field_name = 'drug_source_value') AS drug_source_value,
    min(v) FILTER (WHERE field_name = 'drug_source_concept_id') AS drug_source_concept_id,
    min(v) FILTER (WHERE field_name = 'route_source_value') AS route_source_value,
    min(v) FILTER (WHERE field_name = 'dose_unit_source_value') AS dose_unit_source_value,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(visit_detail_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_detail_id,
  CAST(sig AS VARCHAR) AS sig,
  CAST(CASE WHEN regexp_matches(verbatim_end_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(verbatim_end_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS verbatim_end_date,
  CAST(CASE WHEN regexp_matches(visit_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_occurrence_id,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(CASE WHEN regexp_matches(days_supply, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(days_supply, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(days_supply, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS days_supply,
  CAST(CASE WHEN regexp_matches(quantity, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$') THEN TRY_CAST(regexp_extract(quantity, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS FLOAT) END AS FLOAT) AS quantity,
  CAST(CASE WHEN regexp_matches(person_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(person_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(person_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS person_id,
  CAST(CASE WHEN regexp_matches(drug_exposure_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(drug_exposure_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(drug_exposure_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS drug_exposure_id,
  CAST(CASE WHEN regexp_matches(drug_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(drug_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(drug_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS drug_concept_id,
  CAST(CASE WHEN regexp_matches(drug_exposure_start_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(drug_exposure_start_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS drug_exposure_start_date,
  CAST(CASE WHEN regexp_matches(drug_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(drug_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(drug_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(drug_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(drug_exposure_start_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS drug_exposure_start_datetime,
  CAST(CASE WHEN regexp_matches(drug_exposure_end_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(drug_exposure_end_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS drug_exposure_end_date,
  CAST(CASE WHEN regexp_matches(drug_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(drug_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(drug_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(drug_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(drug_exposure_end_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS drug_exposure_end_datetime,
  CAST(CASE WHEN regexp_matches(drug_type_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(drug_type_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(drug_type_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS drug_type_concept_id,
  CAST(stop_reason AS VARCHAR) AS stop_reason,
  CAST(CASE WHEN regexp_matches(refills, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(refills, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(refills, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS refills,
  CAST(CASE WHEN regexp_matches(route_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(route_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(route_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS route_concept_id,
  CAST(lot_number AS VARCHAR) AS lot_number,
  CAST(drug_source_value AS VARCHAR) AS drug_source_value,
  CAST(CASE WHEN regexp_matches(drug_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(drug_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(drug_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS drug_source_concept_id,
  CAST(route_source_value AS VARCHAR) AS route_source_value,
  CAST(dose_unit_source_value AS VARCHAR) AS dose_unit_source_value,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
s0_device_exposure AS (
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
s0_measurement AS (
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
s0_observation AS (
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
s0_procedure_occurrence AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Procedure'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'visit_detail_id') AS visit_detail_id,
    min(v) FILTER (WHERE field_name = 'procedure_source_concept_id') AS procedure_source_concept_id,
    min(v) FILTER (WHERE field_name = 'procedure_concept_id') AS procedure_concept_id,
    min(v) FILTER (WHERE field_name = 'visit_occurrence_id') AS visit_occurrence_id,
    min(v) FILTER (WHERE field_name = 'person_id') AS person_id,
    min(v) FILTER (WHERE field_name = 'procedure_occurrence_id') AS procedure_occurrence_id,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'modifier_concept_id') AS modifier_concept_id,
    min(v) FILTER (WHERE field_name = 'procedure_date') AS procedure_date,
    min(v) FILTER (WHERE field_name = 'procedure_datetime') AS procedure_datetime,
    min(v) FILTER (WHERE field_name = 'procedure_type_concept_id') AS procedure_type_concept_id,
    min(v) FILTER (WHERE field_name = 'quantity') AS quantity,
    min(v) FILTER (WHERE field_name = 'procedure_source_value') AS procedure_source_value,
    min(v) FILTER (WHERE field_name = 'modifier_source_value') AS modifier_source_value,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(visit_detail_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_detail_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_detail_id,
  CAST(CASE WHEN regexp_matches(procedure_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(procedure_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(procedure_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS procedure_source_concept_id,
  CAST(CASE WHEN regexp_matches(procedure_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(procedure_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(procedure_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS procedure_concept_id,
  CAST(CASE WHEN regexp_matches(visit_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(visit_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS visit_occurrence_id,
  CAST(CASE WHEN regexp_matches(person_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(person_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(person_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS person_id,
  CAST(CASE WHEN regexp_matches(procedure_occurrence_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(procedure_occurrence_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(procedure_occurrence_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS procedure_occurrence_id,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(CASE WHEN regexp_matches(modifier_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(modifier_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(modifier_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS modifier_concept_id,
  CAST(CASE WHEN regexp_matches(procedure_date, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(procedure_date, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END AS DATE) AS procedure_date,
  CAST(CASE WHEN regexp_matches(procedure_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(procedure_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(procedure_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(procedure_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(procedure_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS procedure_datetime,
  CAST(CASE WHEN regexp_matches(procedure_type_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(procedure_type_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(procedure_type_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS procedure_type_concept_id,
  CAST(CASE WHEN regexp_matches(quantity, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(quantity, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(quantity, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS quantity,
  CAST(procedure_source_value AS VARCHAR) AS procedure_source_value,
  CAST(modifier_source_value AS VARCHAR) AS modifier_source_value,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
s0_provider AS (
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
s0_care_site AS (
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
),
s0_location AS (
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
SELECT 'person' AS table_name, 'person_id' AS column_name,
  CAST(count(*) FILTER (WHERE person_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE person_id IS NULL OR gender_concept_id IS NULL OR year_of_birth IS NULL OR race_concept_id IS NULL OR ethnicity_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_person
UNION ALL
SELECT 'person' AS table_name, 'gender_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE gender_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE person_id IS NULL OR gender_concept_id IS NULL OR year_of_birth IS NULL OR race_concept_id IS NULL OR ethnicity_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_person
UNION ALL
SELECT 'person' AS table_name, 'year_of_birth' AS column_name,
  CAST(count(*) FILTER (WHERE year_of_birth IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE person_id IS NULL OR gender_concept_id IS NULL OR year_of_birth IS NULL OR race_concept_id IS NULL OR ethnicity_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_person
UNION ALL
SELECT 'person' AS table_name, 'race_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE race_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE person_id IS NULL OR gender_concept_id IS NULL OR year_of_birth IS NULL OR race_concept_id IS NULL OR ethnicity_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_person
UNION ALL
SELECT 'person' AS table_name, 'ethnicity_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE ethnicity_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE person_id IS NULL OR gender_concept_id IS NULL OR year_of_birth IS NULL OR race_concept_id IS NULL OR ethnicity_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_person
UNION ALL
SELECT 'visit_occurrence' AS table_name, 'visit_occurrence_id' AS column_name,
  CAST(count(*) FILTER (WHERE visit_occurrence_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE visit_occurrence_id IS NULL OR person_id IS NULL OR visit_concept_id IS NULL OR visit_start_date IS NULL OR visit_end_date IS NULL OR visit_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_visit_occurrence
UNION ALL
SELECT 'visit_occurrence' AS table_name, 'person_id' AS column_name,
  CAST(count(*) FILTER (WHERE person_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE visit_occurrence_id IS NULL OR person_id IS NULL OR visit_concept_id IS NULL OR visit_start_date IS NULL OR visit_end_date IS NULL OR visit_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_visit_occurrence
UNION ALL
SELECT 'visit_occurrence' AS table_name, 'visit_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE visit_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE visit_occurrence_id IS NULL OR person_id IS NULL OR visit_concept_id IS NULL OR visit_start_date IS NULL OR visit_end_date IS NULL OR visit_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_visit_occurrence
UNION ALL
SELECT 'visit_occurrence' AS table_name, 'visit_start_date' AS column_name,
  CAST(count(*) FILTER (WHERE visit_start_date IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE visit_occurrence_id IS NULL OR person_id IS NULL OR visit_concept_id IS NULL OR visit_start_date IS NULL OR visit_end_date IS NULL OR visit_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_visit_occurrence
UNION ALL
SELECT 'visit_occurrence' AS table_name, 'visit_end_date' AS column_name,
  CAST(count(*) FILTER (WHERE visit_end_date IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE visit_occurrence_id IS NULL OR person_id IS NULL OR visit_concept_id IS NULL OR visit_start_date IS NULL OR visit_end_date IS NULL OR visit_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_visit_occurrence
UNION ALL
SELECT 'visit_occurrence' AS table_name, 'visit_type_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE visit_type_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE visit_occurrence_id IS NULL OR person_id IS NULL OR visit_concept_id IS NULL OR visit_start_date IS NULL OR visit_end_date IS NULL OR visit_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_visit_occurrence
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'condition_occurrence_id' AS column_name,
  CAST(count(*) FILTER (WHERE condition_occurrence_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE condition_occurrence_id IS NULL OR person_id IS NULL OR condition_concept_id IS NULL OR condition_start_date IS NULL OR condition_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_condition_occurrence
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'person_id' AS column_name,
  CAST(count(*) FILTER (WHERE person_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE condition_occurrence_id IS NULL OR person_id IS NULL OR condition_concept_id IS NULL OR condition_start_date IS NULL OR condition_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_condition_occurrence
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'condition_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE condition_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE condition_occurrence_id IS NULL OR person_id IS NULL OR condition_concept_id IS NULL OR condition_start_date IS NULL OR condition_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_condition_occurrence
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'condition_start_date' AS column_name,
  CAST(count(*) FILTER (WHERE condition_start_date IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE condition_occurrence_id IS NULL OR person_id IS NULL OR condition_concept_id IS NULL OR condition_start_date IS NULL OR condition_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_condition_occurrence
UNION ALL
SELECT 'condition_occurrence' AS table_name, 'condition_type_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE condition_type_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE condition_occurrence_id IS NULL OR person_id IS NULL OR condition_concept_id IS NULL OR condition_start_date IS NULL OR condition_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_condition_occurrence
UNION ALL
SELECT 'drug_exposure' AS table_name, 'drug_exposure_id' AS column_name,
  CAST(count(*) FILTER (WHERE drug_exposure_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE drug_exposure_id IS NULL OR person_id IS NULL OR drug_concept_id IS NULL OR drug_exposure_start_date IS NULL OR drug_exposure_end_date IS NULL OR drug_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_drug_exposure
UNION ALL
SELECT 'drug_exposure' AS table_name, 'person_id' AS column_name,
  CAST(count(*) FILTER (WHERE person_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE drug_exposure_id IS NULL OR person_id IS NULL OR drug_concept_id IS NULL OR drug_exposure_start_date IS NULL OR drug_exposure_end_date IS NULL OR drug_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_drug_exposure
UNION ALL
SELECT 'drug_exposure' AS table_name, 'drug_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE drug_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE drug_exposure_id IS NULL OR person_id IS NULL OR drug_concept_id IS NULL OR drug_exposure_start_date IS NULL OR drug_exposure_end_date IS NULL OR drug_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_drug_exposure
UNION ALL
SELECT 'drug_exposure' AS table_name, 'drug_exposure_start_date' AS column_name,
  CAST(count(*) FILTER (WHERE drug_exposure_start_date IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE drug_exposure_id IS NULL OR person_id IS NULL OR drug_concept_id IS NULL OR drug_exposure_start_date IS NULL OR drug_exposure_end_date IS NULL OR drug_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_drug_exposure
UNION ALL
SELECT 'drug_exposure' AS table_name, 'drug_exposure_end_date' AS column_name,
  CAST(count(*) FILTER (WHERE drug_exposure_end_date IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE drug_exposure_id IS NULL OR person_id IS NULL OR drug_concept_id IS NULL OR drug_exposure_start_date IS NULL OR drug_exposure_end_date IS NULL OR drug_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_drug_exposure
UNION ALL
SELECT 'drug_exposure' AS table_name, 'drug_type_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE drug_type_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE drug_exposure_id IS NULL OR person_id IS NULL OR drug_concept_id IS NULL OR drug_exposure_start_date IS NULL OR drug_exposure_end_date IS NULL OR drug_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_drug_exposure
UNION ALL
SELECT 'device_exposure' AS table_name, 'device_exposure_id' AS column_name,
  CAST(count(*) FILTER (WHERE device_exposure_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE device_exposure_id IS NULL OR person_id IS NULL OR device_concept_id IS NULL OR device_exposure_start_date IS NULL OR device_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_device_exposure
UNION ALL
SELECT 'device_exposure' AS table_name, 'person_id' AS column_name,
  CAST(count(*) FILTER (WHERE person_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE device_exposure_id IS NULL OR person_id IS NULL OR device_concept_id IS NULL OR device_exposure_start_date IS NULL OR device_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_device_exposure
UNION ALL
SELECT 'device_exposure' AS table_name, 'device_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE device_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE device_exposure_id IS NULL OR person_id IS NULL OR device_concept_id IS NULL OR device_exposure_start_date IS NULL OR device_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_device_exposure
UNION ALL
SELECT 'device_exposure' AS table_name, 'device_exposure_start_date' AS column_name,
  CAST(count(*) FILTER (WHERE device_exposure_start_date IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE device_exposure_id IS NULL OR person_id IS NULL OR device_concept_id IS NULL OR device_exposure_start_date IS NULL OR device_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_device_exposure
UNION ALL
SELECT 'device_exposure' AS table_name, 'device_type_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE device_type_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE device_exposure_id IS NULL OR person_id IS NULL OR device_concept_id IS NULL OR device_exposure_start_date IS NULL OR device_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_device_exposure
UNION ALL
SELECT 'measurement' AS table_name, 'measurement_id' AS column_name,
  CAST(count(*) FILTER (WHERE measurement_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE measurement_id IS NULL OR person_id IS NULL OR measurement_concept_id IS NULL OR measurement_date IS NULL OR measurement_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_measurement
UNION ALL
SELECT 'measurement' AS table_name, 'person_id' AS column_name,
  CAST(count(*) FILTER (WHERE person_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE measurement_id IS NULL OR person_id IS NULL OR measurement_concept_id IS NULL OR measurement_date IS NULL OR measurement_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_measurement
UNION ALL
SELECT 'measurement' AS table_name, 'measurement_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE measurement_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE measurement_id IS NULL OR person_id IS NULL OR measurement_concept_id IS NULL OR measurement_date IS NULL OR measurement_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_measurement
UNION ALL
SELECT 'measurement' AS table_name, 'measurement_date' AS column_name,
  CAST(count(*) FILTER (WHERE measurement_date IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE measurement_id IS NULL OR person_id IS NULL OR measurement_concept_id IS NULL OR measurement_date IS NULL OR measurement_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_measurement
UNION ALL
SELECT 'measurement' AS table_name, 'measurement_type_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE measurement_type_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE measurement_id IS NULL OR person_id IS NULL OR measurement_concept_id IS NULL OR measurement_date IS NULL OR measurement_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_measurement
UNION ALL
SELECT 'observation' AS table_name, 'observation_id' AS column_name,
  CAST(count(*) FILTER (WHERE observation_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE observation_id IS NULL OR person_id IS NULL OR observation_concept_id IS NULL OR observation_date IS NULL OR observation_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_observation
UNION ALL
SELECT 'observation' AS table_name, 'person_id' AS column_name,
  CAST(count(*) FILTER (WHERE person_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE observation_id IS NULL OR person_id IS NULL OR observation_concept_id IS NULL OR observation_date IS NULL OR observation_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_observation
UNION ALL
SELECT 'observation' AS table_name, 'observation_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE observation_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE observation_id IS NULL OR person_id IS NULL OR observation_concept_id IS NULL OR observation_date IS NULL OR observation_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_observation
UNION ALL
SELECT 'observation' AS table_name, 'observation_date' AS column_name,
  CAST(count(*) FILTER (WHERE observation_date IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE observation_id IS NULL OR person_id IS NULL OR observation_concept_id IS NULL OR observation_date IS NULL OR observation_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_observation
UNION ALL
SELECT 'observation' AS table_name, 'observation_type_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE observation_type_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE observation_id IS NULL OR person_id IS NULL OR observation_concept_id IS NULL OR observation_date IS NULL OR observation_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_observation
UNION ALL
SELECT 'procedure_occurrence' AS table_name, 'procedure_occurrence_id' AS column_name,
  CAST(count(*) FILTER (WHERE procedure_occurrence_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE procedure_occurrence_id IS NULL OR person_id IS NULL OR procedure_concept_id IS NULL OR procedure_date IS NULL OR procedure_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_procedure_occurrence
UNION ALL
SELECT 'procedure_occurrence' AS table_name, 'person_id' AS column_name,
  CAST(count(*) FILTER (WHERE person_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE procedure_occurrence_id IS NULL OR person_id IS NULL OR procedure_concept_id IS NULL OR procedure_date IS NULL OR procedure_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_procedure_occurrence
UNION ALL
SELECT 'procedure_occurrence' AS table_name, 'procedure_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE procedure_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE procedure_occurrence_id IS NULL OR person_id IS NULL OR procedure_concept_id IS NULL OR procedure_date IS NULL OR procedure_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_procedure_occurrence
UNION ALL
SELECT 'procedure_occurrence' AS table_name, 'procedure_date' AS column_name,
  CAST(count(*) FILTER (WHERE procedure_date IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE procedure_occurrence_id IS NULL OR person_id IS NULL OR procedure_concept_id IS NULL OR procedure_date IS NULL OR procedure_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_procedure_occurrence
UNION ALL
SELECT 'procedure_occurrence' AS table_name, 'procedure_type_concept_id' AS column_name,
  CAST(count(*) FILTER (WHERE procedure_type_concept_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE procedure_occurrence_id IS NULL OR person_id IS NULL OR procedure_concept_id IS NULL OR procedure_date IS NULL OR procedure_type_concept_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_procedure_occurrence
UNION ALL
SELECT 'provider' AS table_name, 'provider_id' AS column_name,
  CAST(count(*) FILTER (WHERE provider_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE provider_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_provider
UNION ALL
SELECT 'care_site' AS table_name, 'care_site_id' AS column_name,
  CAST(count(*) FILTER (WHERE care_site_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE care_site_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_care_site
UNION ALL
SELECT 'location' AS table_name, 'location_id' AS column_name,
  CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE location_id IS NULL) AS BIGINT) AS dropped_rows
FROM s0_location
