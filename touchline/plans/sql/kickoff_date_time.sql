-- Local date and wall-clock time as written in the kickoff text.
SELECT fixture_id, ingested_at, CAST(substr(fixture_date, 1, 10) AS DATE) AS match_date, substr(fixture_date, 12, 8) AS match_time
FROM fixture_results
