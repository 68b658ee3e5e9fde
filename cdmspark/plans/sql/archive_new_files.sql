SELECT f.path, f.content
FROM ccda_files f
WHERE f.size > 0
  AND NOT starts_with(regexp_extract(f.path, '([^/]*)$', 1), '_')
  AND NOT EXISTS (SELECT 1 FROM file_ledger l WHERE l.path = f.path)
ORDER BY f.path
LIMIT 2000
