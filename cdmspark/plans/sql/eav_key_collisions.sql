WITH vals AS (
  SELECT key_value, field_name, domain_name,
    coalesce(CASE WHEN field_value <> 'None' THEN 'v:' || field_value END, 'null') AS v
  FROM eav_store
)
SELECT min(domain_name) AS domain_name, key_value, field_name,
  CAST(count(DISTINCT v) AS BIGINT) AS distinct_values
FROM vals
GROUP BY key_value, field_name HAVING count(DISTINCT v) > 1
