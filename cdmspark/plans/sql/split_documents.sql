WITH decoded AS (
  SELECT path, try(decode(content)) AS text FROM ccda_files
  WHERE size > 0 AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
),
spans AS (
  SELECT path, regexp_extract_all(text, '(?s)<ClinicalDocument.*?</ClinicalDocument>') AS xs
  FROM decoded WHERE text IS NOT NULL
)
SELECT path, CAST(i AS INTEGER) AS doc_index, xml
FROM (SELECT path, unnest(xs) AS xml, unnest(range(len(xs))) AS i FROM spans)
