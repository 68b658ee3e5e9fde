SELECT path, size, modified
FROM ccda_files
WHERE size > 0 AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
  AND NOT EXISTS (SELECT 1 FROM file_ledger)
ORDER BY path
LIMIT 1000
