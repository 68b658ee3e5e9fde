WITH listed AS (
  SELECT path, content FROM ccda_files
  WHERE size > 0 AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
),
grouped AS (
  SELECT path,
    min(path) OVER (PARTITION BY content) AS first_path,
    count(*) OVER (PARTITION BY content) AS copies
  FROM listed
)
SELECT path, first_path, CAST(copies AS BIGINT) AS copies FROM grouped WHERE copies > 1
