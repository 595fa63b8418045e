-- The locations whose type is named ATM.
SELECT location_id
FROM bank_locations JOIN location_types t USING (location_type_id)
WHERE upper(rtrim(t.name, ' ')) = 'ATM'
