-- Better foot, contract expiry and birth date of every latest card, drawn with seed 42 and as_of 2024-08-01.
WITH latest AS (
  SELECT row_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) AS rn FROM player_cards
  ) WHERE rn = 1
),
u AS (
  SELECT row_seq,
    ('0x' || substr(md5(concat_ws('|', '42', 'better_foot', CAST(row_seq AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0 AS u_foot,
    ('0x' || substr(md5(concat_ws('|', '42', 'contract', CAST(row_seq AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0 AS u_contract,
    ('0x' || substr(md5(concat_ws('|', '42', 'birth_date', CAST(row_seq AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0 AS u_birth
  FROM latest
)
SELECT row_seq,
  CASE WHEN u_foot < 0.62 THEN 'Right' WHEN u_foot < 0.92 THEN 'Both' ELSE 'Left' END AS better_foot,
  CAST(DATE '2024-08-01' + to_years(CAST(1 + floor(u_contract * 4) AS INTEGER)) AS DATE) AS contract_expiration,
  CAST(DATE '1985-01-01' + CAST(floor(u_birth * 6210) AS INTEGER) AS DATE) AS birth_date
FROM u
