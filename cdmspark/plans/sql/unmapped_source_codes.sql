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
unused AS (
  SELECT s.*, b.concept_id FROM split s LEFT JOIN best b
    ON b.src_vocab_code_system = s.system AND b.src_code = s.code
    AND b.target_domain_id = s.domain_name
)
,
keys AS (SELECT DISTINCT src_vocab_code_system, src_code FROM code_xwalk),
dom AS (SELECT DISTINCT src_vocab_code_system, src_code, target_domain_id FROM code_xwalk),
reasoned AS (
  SELECT s.domain_name, s.source_value,
    CASE WHEN s.source_value IS NULL THEN 'no_value'
         WHEN s.system IS NULL THEN 'no_system'
         WHEN k.src_code IS NULL THEN 'unknown_code'
         WHEN d.src_code IS NULL THEN 'other_domain' END AS reason
  FROM split s
  LEFT JOIN keys k ON k.src_vocab_code_system = s.system AND k.src_code = s.code
  LEFT JOIN dom d ON d.src_vocab_code_system = s.system AND d.src_code = s.code
    AND d.target_domain_id = s.domain_name
)
SELECT domain_name, source_value, min(reason) AS reason, CAST(count(*) AS BIGINT) AS records
FROM reasoned WHERE reason IS NOT NULL
GROUP BY domain_name, source_value
