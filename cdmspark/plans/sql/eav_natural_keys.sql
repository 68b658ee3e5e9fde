WITH recs AS (
  SELECT key_value, min(domain_name) AS domain_name,
    min(CASE WHEN field_value <> 'None' THEN field_value END)
      FILTER (WHERE field_name = CASE domain_name WHEN 'Person' THEN 'person_id' WHEN 'Visit' THEN 'visit_occurrence_id' WHEN 'Condition' THEN 'condition_occurrence_id' WHEN 'Drug' THEN 'drug_exposure_id' WHEN 'Device' THEN 'device_exposure_id' WHEN 'Measurement' THEN 'measurement_id' WHEN 'Observation' THEN 'observation_id' WHEN 'Procedure' THEN 'procedure_occurrence_id' WHEN 'Provider' THEN 'provider_id' WHEN 'Care_Site' THEN 'care_site_id' WHEN 'Location' THEN 'location_id' END) AS id_value
  FROM eav_store GROUP BY key_value
)
SELECT domain_name, key_value,
  CASE WHEN id_value IS NOT NULL THEN domain_name || '|' || id_value END AS natural_key
FROM recs
