WITH rows AS (
  SELECT 'code' AS kind, src_vocab_code_system AS system, src_code AS code,
    CAST(source_concept_id AS INTEGER) AS s, target_domain_id AS d, CAST(target_concept_id AS INTEGER) AS t
  FROM code_xwalk
  UNION ALL
  SELECT 'valueset', codeSystem, src_cd, CAST(NULL AS INTEGER), target_domain_id, CASE WHEN regexp_matches(target_concept_id, '^\s*([+-]?\d+)\s*$') THEN TRY_CAST(regexp_extract(target_concept_id, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) END FROM valueset_xwalk
  UNION ALL
  SELECT 'visit', codeSystem, src_cd, CAST(NULL AS INTEGER), target_domain_id, CASE WHEN regexp_matches(target_concept_id, '^\s*([+-]?\d+)\s*$') THEN TRY_CAST(regexp_extract(target_concept_id, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) END FROM visit_xwalk
)
SELECT kind, system, code,
  list({'source_concept_id': s, 'target_domain_id': d, 'target_concept_id': t}
       ORDER BY s ASC NULLS FIRST, d ASC NULLS FIRST, t ASC NULLS FIRST) AS candidates
FROM rows GROUP BY kind, system, code
