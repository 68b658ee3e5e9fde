WITH candidates AS (
  SELECT m.response_file_path AS path, m.mspi, p.data_partner_id
  FROM ccda_metadata m
  JOIN site_partners p ON p.healthcare_site = m.healthcare_site
),
best AS (
  SELECT path, mspi, data_partner_id,
    row_number() OVER (PARTITION BY path
                       ORDER BY mspi DESC NULLS LAST, data_partner_id DESC NULLS LAST) AS rn
  FROM candidates
)
SELECT f.path, b.mspi, b.data_partner_id
FROM ccda_files f
LEFT JOIN best b ON b.path = f.path AND b.rn = 1
