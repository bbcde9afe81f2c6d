-- One row per stadium row and broken rule.
SELECT stadium_name, club, 'stadium_name' AS error_column, 'width' AS error_rule FROM stadium_sheet WHERE length(stadium_name) > 60
UNION ALL SELECT stadium_name, club, 'city', 'width' FROM stadium_sheet WHERE length(city) > 50
UNION ALL SELECT stadium_name, club, 'capacity', 'check' FROM stadium_sheet WHERE capacity <= 0
