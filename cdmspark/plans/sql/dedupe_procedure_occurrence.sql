WITH s0 AS (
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
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY procedure_occurrence_id, person_id, provider_id, procedure_date, procedure_datetime, procedure_source_value, filename
    ORDER BY -(CASE WHEN (visit_occurrence_id IS NOT NULL AND visit_occurrence_id <> -1) THEN 1 ELSE 0 END) ASC, visit_detail_id ASC NULLS LAST, procedure_source_concept_id ASC NULLS LAST, procedure_concept_id ASC NULLS LAST, visit_occurrence_id ASC NULLS LAST, person_id ASC NULLS LAST, procedure_occurrence_id ASC NULLS LAST, provider_id ASC NULLS LAST, modifier_concept_id ASC NULLS LAST, procedure_date ASC NULLS LAST, procedure_datetime ASC NULLS LAST, procedure_type_concept_id ASC NULLS LAST, quantity ASC NULLS LAST, procedure_source_value ASC NULLS LAST, modifier_source_value ASC NULLS LAST, cfg_name ASC NULLS LAST, data_partner_id ASC NULLS LAST, filename ASC NULLS LAST
  ) AS rn
  FROM s0
)
SELECT visit_detail_id, procedure_source_concept_id, procedure_concept_id, visit_occurrence_id, person_id, procedure_occurrence_id, provider_id, modifier_concept_id, procedure_date, procedure_datetime, procedure_type_concept_id, quantity, procedure_source_value, modifier_source_value, cfg_name, data_partner_id, filename
FROM ranked WHERE rn = 1
