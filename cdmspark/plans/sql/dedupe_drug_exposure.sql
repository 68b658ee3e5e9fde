WITH s0 AS (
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
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY drug_exposure_id, person_id, drug_exposure_start_date, filename
    ORDER BY -(CASE WHEN (visit_occurrence_id IS NOT NULL AND visit_occurrence_id <> -1) THEN 1 ELSE 0 END + CASE WHEN (drug_source_value IS NOT NULL AND drug_source_value <> '') THEN 1 ELSE 0 END) ASC, visit_detail_id ASC NULLS LAST, sig ASC NULLS LAST, verbatim_end_date ASC NULLS LAST, visit_occurrence_id ASC NULLS LAST, provider_id ASC NULLS LAST, days_supply ASC NULLS LAST, quantity ASC NULLS LAST, person_id ASC NULLS LAST, drug_exposure_id ASC NULLS LAST, drug_concept_id ASC NULLS LAST, drug_exposure_start_date ASC NULLS LAST, drug_exposure_start_datetime ASC NULLS LAST, drug_exposure_end_date ASC NULLS LAST, drug_exposure_end_datetime ASC NULLS LAST, drug_type_concept_id ASC NULLS LAST, stop_reason ASC NULLS LAST, refills ASC NULLS LAST, route_concept_id ASC NULLS LAST, lot_number ASC NULLS LAST, drug_source_value ASC NULLS LAST, drug_source_concept_id ASC NULLS LAST, route_source_value ASC NULLS LAST, dose_unit_source_value ASC NULLS LAST, cfg_name ASC NULLS LAST, data_partner_id ASC NULLS LAST, filename ASC NULLS LAST
  ) AS rn
  FROM s0
)
SELECT visit_detail_id, sig, verbatim_end_date, visit_occurrence_id, provider_id, days_supply, quantity, person_id, drug_exposure_id, drug_concept_id, drug_exposure_start_date, drug_exposure_start_datetime, drug_exposure_end_date, drug_exposure_end_datetime, drug_type_concept_id, stop_reason, refills, route_concept_id, lot_number, drug_source_value, drug_source_concept_id, route_source_value, dose_unit_source_value, cfg_name, data_partner_id, filename
FROM ranked WHERE rn = 1
