SELECT domain_name, field_name,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE field_value IS NULL OR field_value = 'None') AS BIGINT) AS null_rows,
  CAST(count(*) FILTER (WHERE field_value = '') AS BIGINT) AS empty_rows,
  CAST(count(DISTINCT CASE WHEN field_value <> 'None' AND field_value <> '' THEN field_value END) AS BIGINT) AS distinct_values,
  CAST(count(DISTINCT key_value) AS BIGINT) AS records
FROM eav_store GROUP BY domain_name, field_name
