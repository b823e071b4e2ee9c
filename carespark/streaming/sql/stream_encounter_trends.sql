-- The encounter trends mart, maintained from the encounter stream.
SELECT * FROM ({{encounter_trends}})
