-- One row per manager row and over-wide column after the name split.
SELECT manager, club, 'manager_name' AS error_column FROM manager_sheet
WHERE length(CASE WHEN strpos(manager, ' ') > 0 THEN substr(manager, 1, strpos(manager, ' ') - 1) ELSE manager END) > 50
UNION ALL SELECT manager, club, 'manager_surname' FROM manager_sheet
WHERE strpos(manager, ' ') > 0 AND length(substr(manager, strpos(manager, ' ') + 1)) > 50
UNION ALL SELECT manager, club, 'nationality' FROM manager_sheet WHERE length(nation) > 30
