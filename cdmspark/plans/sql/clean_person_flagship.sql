WITH src AS (
WITH s1 AS (
WITH s0 AS (
WITH rows AS (
  SELECT key_value, field_name,
    CASE WHEN field_value <> 'None' THEN field_value END AS v
  FROM eav_store WHERE domain_name = 'Person'
),
wide AS (
  SELECT key_value,
    min(v) FILTER (WHERE field_name = 'person_id') AS person_id,
    min(v) FILTER (WHERE field_name = 'gender_concept_id') AS gender_concept_id,
    min(v) FILTER (WHERE field_name = 'year_of_birth') AS year_of_birth,
    min(v) FILTER (WHERE field_name = 'month_of_birth') AS month_of_birth,
    min(v) FILTER (WHERE field_name = 'day_of_birth') AS day_of_birth,
    min(v) FILTER (WHERE field_name = 'birth_datetime') AS birth_datetime,
    min(v) FILTER (WHERE field_name = 'race_concept_id') AS race_concept_id,
    min(v) FILTER (WHERE field_name = 'ethnicity_concept_id') AS ethnicity_concept_id,
    min(v) FILTER (WHERE field_name = 'location_id') AS location_id,
    min(v) FILTER (WHERE field_name = 'provider_id') AS provider_id,
    min(v) FILTER (WHERE field_name = 'care_site_id') AS care_site_id,
    min(v) FILTER (WHERE field_name = 'person_source_value') AS person_source_value,
    min(v) FILTER (WHERE field_name = 'gender_source_value') AS gender_source_value,
    min(v) FILTER (WHERE field_name = 'gender_source_concept_id') AS gender_source_concept_id,
    min(v) FILTER (WHERE field_name = 'race_source_value') AS race_source_value,
    min(v) FILTER (WHERE field_name = 'race_source_concept_id') AS race_source_concept_id,
    min(v) FILTER (WHERE field_name = 'ethnicity_source_value') AS ethnicity_source_value,
    min(v) FILTER (WHERE field_name = 'ethnicity_source_concept_id') AS ethnicity_source_concept_id,
    min(v) FILTER (WHERE field_name = 'cfg_name') AS cfg_name,
    min(v) FILTER (WHERE field_name = 'data_partner_id') AS data_partner_id,
    min(v) FILTER (WHERE field_name = 'filename') AS filename
  FROM rows GROUP BY key_value
)
SELECT
  CAST(CASE WHEN regexp_matches(person_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(person_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(person_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS person_id,
  CAST(CASE WHEN regexp_matches(gender_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(gender_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(gender_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS gender_concept_id,
  CAST(CASE WHEN regexp_matches(year_of_birth, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(year_of_birth, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(year_of_birth, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS year_of_birth,
  CAST(CASE WHEN regexp_matches(month_of_birth, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(month_of_birth, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(month_of_birth, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS month_of_birth,
  CAST(CASE WHEN regexp_matches(day_of_birth, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(day_of_birth, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(day_of_birth, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS day_of_birth,
  CAST(CASE WHEN regexp_matches(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?') THEN TRY_CAST(CASE WHEN regexp_extract(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) = '' THEN regexp_extract(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) ELSE regexp_extract(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 1) || ' ' || regexp_extract(birth_datetime, '^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?', 2) END AS TIMESTAMP) END AS TIMESTAMP) AS birth_datetime,
  CAST(CASE WHEN regexp_matches(race_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(race_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(race_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS race_concept_id,
  CAST(CASE WHEN regexp_matches(ethnicity_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(ethnicity_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(ethnicity_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS ethnicity_concept_id,
  CAST(CASE WHEN regexp_matches(location_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(location_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(location_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS location_id,
  CAST(CASE WHEN regexp_matches(provider_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(provider_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(provider_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS provider_id,
  CAST(CASE WHEN regexp_matches(care_site_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(care_site_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS BIGINT) END AS BIGINT) AS care_site_id,
  CAST(person_source_value AS VARCHAR) AS person_source_value,
  CAST(gender_source_value AS VARCHAR) AS gender_source_value,
  CAST(CASE WHEN regexp_matches(gender_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(gender_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(gender_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS gender_source_concept_id,
  CAST(race_source_value AS VARCHAR) AS race_source_value,
  CAST(CASE WHEN regexp_matches(race_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(race_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(race_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS race_source_concept_id,
  CAST(ethnicity_source_value AS VARCHAR) AS ethnicity_source_value,
  CAST(CASE WHEN regexp_matches(ethnicity_source_concept_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(ethnicity_source_concept_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(ethnicity_source_concept_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS ethnicity_source_concept_id,
  CAST(cfg_name AS VARCHAR) AS cfg_name,
  CAST(CASE WHEN regexp_matches(data_partner_id, '^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1), '\d') THEN regexp_extract(data_partner_id, '^\s*([+-]?\d*)', 1) ELSE '0' END AS INTEGER) END AS INTEGER) AS data_partner_id,
  CAST(filename AS VARCHAR) AS filename
FROM wide
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY person_id
    ORDER BY -(CASE WHEN (gender_concept_id IS NOT NULL AND gender_concept_id <> -1) THEN 1 ELSE 0 END + CASE WHEN (ethnicity_concept_id IS NOT NULL AND ethnicity_concept_id <> -1) THEN 1 ELSE 0 END + CASE WHEN (race_concept_id IS NOT NULL AND race_concept_id <> -1) THEN 1 ELSE 0 END) ASC, person_id ASC NULLS LAST, gender_concept_id ASC NULLS LAST, year_of_birth ASC NULLS LAST, month_of_birth ASC NULLS LAST, day_of_birth ASC NULLS LAST, birth_datetime ASC NULLS LAST, race_concept_id ASC NULLS LAST, ethnicity_concept_id ASC NULLS LAST, location_id ASC NULLS LAST, provider_id ASC NULLS LAST, care_site_id ASC NULLS LAST, person_source_value ASC NULLS LAST, gender_source_value ASC NULLS LAST, gender_source_concept_id ASC NULLS LAST, race_source_value ASC NULLS LAST, race_source_concept_id ASC NULLS LAST, ethnicity_source_value ASC NULLS LAST, ethnicity_source_concept_id ASC NULLS LAST, cfg_name ASC NULLS LAST, data_partner_id ASC NULLS LAST, filename ASC NULLS LAST
  ) AS rn
  FROM s0
)
SELECT person_id, gender_concept_id, year_of_birth, month_of_birth, day_of_birth, birth_datetime, race_concept_id, ethnicity_concept_id, location_id, provider_id, care_site_id, person_source_value, gender_source_value, gender_source_concept_id, race_source_value, race_source_concept_id, ethnicity_source_value, ethnicity_source_concept_id, cfg_name, data_partner_id, filename
FROM ranked WHERE rn = 1
)
SELECT s1.person_id, CASE WHEN regexp_matches(v0.target_concept_id, '^\s*([+-]?\d+)\s*$') THEN TRY_CAST(regexp_extract(v0.target_concept_id, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) END AS gender_concept_id, s1.year_of_birth, s1.month_of_birth, s1.day_of_birth, s1.birth_datetime, CASE WHEN regexp_matches(v1.target_concept_id, '^\s*([+-]?\d+)\s*$') THEN TRY_CAST(regexp_extract(v1.target_concept_id, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) END AS race_concept_id, CASE WHEN regexp_matches(v2.target_concept_id, '^\s*([+-]?\d+)\s*$') THEN TRY_CAST(regexp_extract(v2.target_concept_id, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) END AS ethnicity_concept_id, s1.location_id, s1.provider_id, s1.care_site_id, s1.person_source_value, s1.gender_source_value, s1.gender_source_concept_id, s1.race_source_value, s1.race_source_concept_id, s1.ethnicity_source_value, s1.ethnicity_source_concept_id, s1.cfg_name, s1.data_partner_id, s1.filename
FROM s1
LEFT JOIN valueset_xwalk v0 ON v0.codeSystem = '2.16.840.1.113883.5.1' AND v0.src_cd = s1.gender_source_value
LEFT JOIN valueset_xwalk v1 ON v1.codeSystem = '2.16.840.1.113883.5.104' AND v1.src_cd = s1.race_source_value
LEFT JOIN valueset_xwalk v2 ON v2.codeSystem = '2.16.840.1.113883.6.238' AND v2.src_cd = s1.ethnicity_source_value
),
s AS (SELECT * FROM src WHERE person_id IS NOT NULL AND gender_concept_id IS NOT NULL AND year_of_birth IS NOT NULL AND race_concept_id IS NOT NULL AND ethnicity_concept_id IS NOT NULL)
SELECT DISTINCT s.person_id, s.person_id AS global_person_id, s.gender_concept_id, s.year_of_birth, s.month_of_birth, s.day_of_birth, s.birth_datetime, s.race_concept_id, s.ethnicity_concept_id, s.location_id, s.provider_id, s.care_site_id, s.person_source_value, s.gender_source_value, s.gender_source_concept_id, s.race_source_value, s.race_source_concept_id, s.ethnicity_source_value, s.ethnicity_source_concept_id, s.data_partner_id
FROM s
