-- Matches per referee when each distinct fixture draws a referee with seed 42.
SELECT CAST(floor(('0x' || substr(md5(concat_ws('|', '42', 'referee', CAST(fixture_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0
    * (SELECT count(*) FROM referee_sheet)) AS BIGINT) AS referee_id, count(*) AS matches
FROM (SELECT DISTINCT fixture_id FROM fixture_results) GROUP BY 1
