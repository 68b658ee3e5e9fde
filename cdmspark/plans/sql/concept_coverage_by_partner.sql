WITH records AS (
  SELECT key_value, min(domain_name) AS domain_name,
    min(CASE WHEN field_value <> 'None' THEN field_value END)
      FILTER (WHERE field_name = CASE domain_name WHEN 'Condition' THEN 'condition_source_value' WHEN 'Drug' THEN 'drug_source_value' WHEN 'Device' THEN 'device_source_value' WHEN 'Measurement' THEN 'measurement_source_value' WHEN 'Observation' THEN 'observation_source_value' WHEN 'Procedure' THEN 'procedure_source_value' END) AS source_value,
    min(CASE WHEN field_value <> 'None' THEN field_value END)
      FILTER (WHERE field_name = 'data_partner_id') AS partner
  FROM eav_store WHERE domain_name IN ('Condition', 'Drug', 'Device', 'Measurement', 'Observation', 'Procedure')
  GROUP BY key_value
),
split AS (
  SELECT *, string_split(source_value, '|')[1] AS code,
    string_split(source_value, '|')[2] AS system FROM records
),
best AS (
  SELECT src_vocab_code_system, src_code, target_domain_id,
    min(target_concept_id) AS concept_id
  FROM code_xwalk GROUP BY ALL
),
resolved AS (
  SELECT s.*, b.concept_id FROM split s LEFT JOIN best b
    ON b.src_vocab_code_system = s.system AND b.src_code = s.code
    AND b.target_domain_id = s.domain_name
)
SELECT CASE WHEN regexp_matches(partner, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(partner, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(partner, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS data_partner_id, domain_name,
  CAST(count(*) AS BIGINT) AS records, CAST(count(concept_id) AS BIGINT) AS mapped,
  CAST(count(concept_id) AS DOUBLE) / count(*) AS share
FROM resolved
GROUP BY 1, 2
