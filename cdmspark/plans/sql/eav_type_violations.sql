WITH declared(domain_name, field_name, declared_type) AS (
  VALUES
    ('Person', 'person_id', 'bigint'),
    ('Person', 'gender_concept_id', 'int'),
    ('Person', 'year_of_birth', 'int'),
    ('Person', 'month_of_birth', 'int'),
    ('Person', 'day_of_birth', 'int'),
    ('Person', 'birth_datetime', 'timestamp_ntz'),
    ('Person', 'race_concept_id', 'int'),
    ('Person', 'ethnicity_concept_id', 'int'),
    ('Person', 'location_id', 'bigint'),
    ('Person', 'provider_id', 'bigint'),
    ('Person', 'care_site_id', 'bigint'),
    ('Person', 'gender_source_concept_id', 'int'),
    ('Person', 'race_source_concept_id', 'int'),
    ('Person', 'ethnicity_source_concept_id', 'int'),
    ('Person', 'data_partner_id', 'int'),
    ('Visit', 'person_id', 'bigint'),
    ('Visit', 'visit_occurrence_id', 'bigint'),
    ('Visit', 'visit_source_concept_id', 'int'),
    ('Visit', 'preceding_visit_occurrence_id', 'bigint'),
    ('Visit', 'discharge_to_concept_id', 'int'),
    ('Visit', 'admitting_source_concept_id', 'int'),
    ('Visit', 'care_site_id', 'bigint'),
    ('Visit', 'provider_id', 'bigint'),
    ('Visit', 'visit_concept_id', 'int'),
    ('Visit', 'visit_start_date', 'date'),
    ('Visit', 'visit_start_datetime', 'timestamp_ntz'),
    ('Visit', 'visit_end_date', 'date'),
    ('Visit', 'visit_end_datetime', 'timestamp_ntz'),
    ('Visit', 'visit_type_concept_id', 'int'),
    ('Visit', 'data_partner_id', 'int'),
    ('Condition', 'condition_occurrence_id', 'bigint'),
    ('Condition', 'person_id', 'bigint'),
    ('Condition', 'condition_concept_id', 'int'),
    ('Condition', 'condition_start_date', 'date'),
    ('Condition', 'condition_start_datetime', 'timestamp_ntz'),
    ('Condition', 'condition_end_date', 'date'),
    ('Condition', 'condition_end_datetime', 'timestamp_ntz'),
    ('Condition', 'condition_type_concept_id', 'int'),
    ('Condition', 'condition_status_concept_id', 'int'),
    ('Condition', 'provider_id', 'bigint'),
    ('Condition', 'visit_occurrence_id', 'bigint'),
    ('Condition', 'visit_detail_id', 'bigint'),
    ('Condition', 'condition_source_concept_id', 'int'),
    ('Condition', 'data_partner_id', 'int'),
    ('Drug', 'visit_detail_id', 'bigint'),
    ('Drug', 'verbatim_end_date', 'date'),
    ('Drug', 'visit_occurrence_id', 'bigint'),
    ('Drug', 'provider_id', 'bigint'),
    ('Drug', 'days_supply', 'int'),
    ('Drug', 'quantity', 'float'),
    ('Drug', 'person_id', 'bigint'),
    ('Drug', 'drug_exposure_id', 'bigint'),
    ('Drug', 'drug_concept_id', 'int'),
    ('Drug', 'drug_exposure_start_date', 'date'),
    ('Drug', 'drug_exposure_start_datetime', 'timestamp_ntz'),
    ('Drug', 'drug_exposure_end_date', 'date'),
    ('Drug', 'drug_exposure_end_datetime', 'timestamp_ntz'),
    ('Drug', 'drug_type_concept_id', 'int'),
    ('Drug', 'refills', 'int'),
    ('Drug', 'route_concept_id', 'int'),
    ('Drug', 'drug_source_concept_id', 'int'),
    ('Drug', 'data_partner_id', 'int'),
    ('Device', 'visit_detail_id', 'bigint'),
    ('Device', 'visit_occurrence_id', 'bigint'),
    ('Device', 'provider_id', 'bigint'),
    ('Device', 'person_id', 'bigint'),
    ('Device', 'device_exposure_id', 'bigint'),
    ('Device', 'device_concept_id', 'int'),
    ('Device', 'device_exposure_start_date', 'date'),
    ('Device', 'device_exposure_start_datetime', 'timestamp_ntz'),
    ('Device', 'device_exposure_end_date', 'date'),
    ('Device', 'device_exposure_end_datetime', 'timestamp_ntz'),
    ('Device', 'device_type_concept_id', 'int'),
    ('Device', 'quantity', 'int'),
    ('Device', 'device_source_concept_id', 'int'),
    ('Device', 'data_partner_id', 'int'),
    ('Measurement', 'measurement_id', 'bigint'),
    ('Measurement', 'person_id', 'bigint'),
    ('Measurement', 'measurement_concept_id', 'int'),
    ('Measurement', 'measurement_date', 'date'),
    ('Measurement', 'measurement_datetime', 'timestamp_ntz'),
    ('Measurement', 'measurement_type_concept_id', 'int'),
    ('Measurement', 'operator_concept_id', 'int'),
    ('Measurement', 'value_as_number', 'double'),
    ('Measurement', 'value_as_concept_id', 'int'),
    ('Measurement', 'unit_concept_id', 'int'),
    ('Measurement', 'range_low', 'float'),
    ('Measurement', 'range_high', 'float'),
    ('Measurement', 'provider_id', 'bigint'),
    ('Measurement', 'visit_occurrence_id', 'bigint'),
    ('Measurement', 'visit_detail_id', 'bigint'),
    ('Measurement', 'measurement_source_concept_id', 'int'),
    ('Measurement', 'data_partner_id', 'int'),
    ('Observation', 'visit_detail_id', 'bigint'),
    ('Observation', 'visit_occurrence_id', 'bigint'),
    ('Observation', 'provider_id', 'bigint'),
    ('Observation', 'value_as_number', 'double'),
    ('Observation', 'person_id', 'bigint'),
    ('Observation', 'observation_id', 'bigint'),
    ('Observation', 'observation_concept_id', 'int'),
    ('Observation', 'observation_source_concept_id', 'int'),
    ('Observation', 'observation_date', 'date'),
    ('Observation', 'observation_datetime', 'timestamp_ntz'),
    ('Observation', 'observation_type_concept_id', 'int'),
    ('Observation', 'value_as_concept_id', 'int'),
    ('Observation', 'qualifier_concept_id', 'int'),
    ('Observation', 'unit_concept_id', 'int'),
    ('Observation', 'data_partner_id', 'int'),
    ('Procedure', 'visit_detail_id', 'bigint'),
    ('Procedure', 'procedure_source_concept_id', 'int'),
    ('Procedure', 'procedure_concept_id', 'int'),
    ('Procedure', 'visit_occurrence_id', 'bigint'),
    ('Procedure', 'person_id', 'bigint'),
    ('Procedure', 'procedure_occurrence_id', 'bigint'),
    ('Procedure', 'provider_id', 'bigint'),
    ('Procedure', 'modifier_concept_id', 'int'),
    ('Procedure', 'procedure_date', 'date'),
    ('Procedure', 'procedure_datetime', 'timestamp_ntz'),
    ('Procedure', 'procedure_type_concept_id', 'int'),
    ('Procedure', 'quantity', 'int'),
    ('Procedure', 'data_partner_id', 'int'),
    ('Provider', 'year_of_birth', 'int'),
    ('Provider', 'care_site_id', 'bigint'),
    ('Provider', 'provider_id', 'bigint'),
    ('Provider', 'specialty_concept_id', 'int'),
    ('Provider', 'gender_concept_id', 'int'),
    ('Provider', 'specialty_source_concept_id', 'int'),
    ('Provider', 'gender_source_concept_id', 'int'),
    ('Provider', 'data_partner_id', 'int'),
    ('Care_Site', 'location_id', 'bigint'),
    ('Care_Site', 'care_site_id', 'bigint'),
    ('Care_Site', 'place_of_service_concept_id', 'int'),
    ('Care_Site', 'data_partner_id', 'int'),
    ('Location', 'location_id', 'bigint'),
    ('Location', 'data_partner_id', 'int')
),
checked AS (
  SELECT e.domain_name, e.field_name, e.field_value, d.declared_type,
  CASE declared_type
    WHEN 'int' THEN (CASE WHEN regexp_matches(field_value, '^\s*([+-]?\d+)\s*$') THEN TRY_CAST(regexp_extract(field_value, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) END) IS NOT NULL
    WHEN 'bigint' THEN (CASE WHEN regexp_matches(field_value, '^\s*([+-]?\d+)\s*$') THEN TRY_CAST(regexp_extract(field_value, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) END) IS NOT NULL
    WHEN 'float' THEN regexp_matches(field_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$')
    WHEN 'double' THEN regexp_matches(field_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$')
    WHEN 'date' THEN (CASE WHEN regexp_matches(field_value, '^\s*(\d{4}-\d{2}-\d{2})') THEN TRY_CAST(regexp_extract(field_value, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE) END) IS NOT NULL
    WHEN 'timestamp_ntz' THEN (regexp_matches(field_value, '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)') AND TRY_CAST(regexp_extract(field_value, '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)', 1) || ' ' || regexp_extract(field_value, '^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)', 2) AS TIMESTAMP) IS NOT NULL)
  END AS fits
  FROM eav_store e JOIN declared d USING (domain_name, field_name)
  WHERE e.field_value IS NOT NULL AND e.field_value <> 'None'
)
SELECT domain_name, field_name, field_value, min(declared_type) AS declared_type,
  CAST(count(*) AS BIGINT) AS rows
FROM checked WHERE NOT fits
GROUP BY domain_name, field_name, field_value
