-- Insert-only routing of the additional/ match rows against the parsed keys of main/ rows.
WITH typed AS (
  SELECT source_file, line_no, split_part(source_file, '/', 1) AS folder,
    fixture_id AS raw_fixture_id, home_team_id AS raw_home_team_id, away_team_id AS raw_away_team_id,
    goals_home AS raw_goals_home, goals_away AS raw_goals_away, match_date AS raw_match_date,
    match_time AS raw_match_time, matchday_number AS raw_matchday_number, referee_id AS raw_referee_id,
    CASE WHEN trim(coalesce(fixture_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(fixture_id), '-?[0-9]+') THEN TRY_CAST(trim(fixture_id) AS BIGINT) END AS match_id,
    trim(coalesce(fixture_id, '')) <> '' AND match_id IS NULL AS bad_fixture_id,
    CASE WHEN trim(coalesce(match_date, '')) = '' THEN NULL
         WHEN regexp_full_match(trim(match_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(match_date) AS DATE) END AS d,
    trim(coalesce(match_date, '')) <> '' AND d IS NULL AS bad_match_date,
    CASE WHEN regexp_full_match(trim(match_time), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN trim(match_time) END AS t,
    trim(coalesce(match_time, '')) <> '' AND t IS NULL AS bad_match_time,
    CASE WHEN trim(coalesce(home_team_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(home_team_id), '-?[0-9]+') THEN TRY_CAST(trim(home_team_id) AS BIGINT) END AS home,
    trim(coalesce(home_team_id, '')) <> '' AND home IS NULL AS bad_home_team_id,
    CASE WHEN trim(coalesce(away_team_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(away_team_id), '-?[0-9]+') THEN TRY_CAST(trim(away_team_id) AS BIGINT) END AS away,
    trim(coalesce(away_team_id, '')) <> '' AND away IS NULL AS bad_away_team_id,
    CASE WHEN trim(coalesce(goals_home, '')) = '' THEN 0
         WHEN regexp_full_match(trim(goals_home), '-?[0-9]+') THEN TRY_CAST(trim(goals_home) AS INTEGER) END AS gh,
    trim(coalesce(goals_home, '')) <> '' AND gh IS NULL AS bad_goals_home,
    CASE WHEN trim(coalesce(goals_away, '')) = '' THEN 0
         WHEN regexp_full_match(trim(goals_away), '-?[0-9]+') THEN TRY_CAST(trim(goals_away) AS INTEGER) END AS ga,
    trim(coalesce(goals_away, '')) <> '' AND ga IS NULL AS bad_goals_away,
    CASE WHEN trim(coalesce(referee_id, '')) = '' THEN 0
         WHEN regexp_full_match(trim(referee_id), '-?[0-9]+') THEN TRY_CAST(trim(referee_id) AS BIGINT) END AS ref,
    trim(coalesce(referee_id, '')) <> '' AND ref IS NULL AS bad_referee_id,
    CASE WHEN trim(coalesce(matchday_number, '')) = '' THEN 0
         WHEN regexp_full_match(trim(matchday_number), '-?[0-9]+') THEN TRY_CAST(trim(matchday_number) AS INTEGER) END AS md,
    trim(coalesce(matchday_number, '')) <> '' AND md IS NULL AS bad_matchday_number,
    true AS _end
  FROM staged_matches
),
n_ref AS (SELECT count(*) AS n FROM referee_sheet),
checked AS (
  SELECT t.*,
    CASE
      WHEN bad_fixture_id OR bad_match_date OR bad_match_time OR bad_home_team_id OR bad_away_team_id
        OR bad_goals_home OR bad_goals_away OR bad_referee_id OR bad_matchday_number THEN 1
      WHEN gh NOT BETWEEN 0 AND 255 OR ga NOT BETWEEN 0 AND 255 OR md NOT BETWEEN 0 AND 255 THEN 2
      WHEN md NOT BETWEEN 0 AND 38 THEN 4
      WHEN ref NOT BETWEEN 0 AND (SELECT n FROM n_ref) - 1 THEN 5
    END AS code,
    CASE
      WHEN bad_fixture_id THEN 'fixture_id' WHEN bad_match_date THEN 'match_date' WHEN bad_match_time THEN 'match_time'
      WHEN bad_home_team_id THEN 'home_team_id' WHEN bad_away_team_id THEN 'away_team_id' WHEN bad_goals_home THEN 'goals_home'
      WHEN bad_goals_away THEN 'goals_away' WHEN bad_referee_id THEN 'referee_id' WHEN bad_matchday_number THEN 'matchday_number'
      WHEN gh NOT BETWEEN 0 AND 255 THEN 'goals_home' WHEN ga NOT BETWEEN 0 AND 255 THEN 'goals_away'
      WHEN md NOT BETWEEN 0 AND 255 THEN 'matchday_number'
      WHEN md NOT BETWEEN 0 AND 38 THEN 'matchday_number'
      WHEN ref NOT BETWEEN 0 AND (SELECT n FROM n_ref) - 1 THEN 'referee_id'
    END AS col
  FROM typed t
),
batch AS (
  SELECT c.*, match_id IN (SELECT match_id FROM typed WHERE folder = 'main' AND match_id IS NOT NULL) AS dup
  FROM checked c WHERE folder = 'additional'
),
ranked AS (
  SELECT b.*,
    CASE WHEN NOT coalesce(dup, false) AND code IS NULL
         THEN row_number() OVER (PARTITION BY match_id, (NOT coalesce(dup, false) AND code IS NULL) ORDER BY source_file, line_no) END AS rn
  FROM batch b
),
routed AS (
  SELECT *,
    CASE WHEN coalesce(dup, false) THEN 'duplicate' WHEN code IS NOT NULL OR rn > 1 THEN 'rejected' ELSE 'inserted' END AS route,
    CASE WHEN coalesce(dup, false) THEN NULL WHEN code IS NOT NULL THEN code WHEN rn > 1 THEN 6 END AS error_code,
    CASE WHEN coalesce(dup, false) THEN NULL WHEN code IS NOT NULL THEN col WHEN rn > 1 THEN 'fixture_id' END AS error_column
  FROM ranked
)
SELECT source_file, line_no, match_id, route, error_code, error_column FROM routed
