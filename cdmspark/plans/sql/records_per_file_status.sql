WITH recs AS (
  SELECT key_value, min(domain_name) AS domain_name,
    min(CASE WHEN field_value <> 'None' THEN field_value END) FILTER (WHERE field_name = 'filename') AS filename,
    min(CASE WHEN field_value <> 'None' THEN field_value END) FILTER (WHERE field_name = 'cfg_name') AS config
  FROM eav_store GROUP BY key_value
),
counts AS (
  SELECT filename, domain_name AS domain, config, CAST(count(*) AS BIGINT) AS num_new_rows
  FROM recs GROUP BY ALL
)
SELECT filename, domain, config, num_new_rows,
  CAST(sum(num_new_rows) OVER (PARTITION BY domain ORDER BY filename ASC NULLS FIRST, config ASC NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS accumulating_domain_rows
FROM counts
