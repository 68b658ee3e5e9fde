SELECT 'code' AS crosswalk, CAST((SELECT count(*) FROM code_xwalk) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT src_vocab_code_system, src_code FROM code_xwalk)) AS BIGINT) AS distinct_keys
UNION ALL
SELECT 'valueset', (SELECT count(*) FROM valueset_xwalk),
  (SELECT count(*) FROM (SELECT DISTINCT codeSystem, src_cd FROM valueset_xwalk))
UNION ALL
SELECT 'visit', (SELECT count(*) FROM visit_xwalk),
  (SELECT count(*) FROM (SELECT DISTINCT codeSystem, src_cd FROM visit_xwalk))
