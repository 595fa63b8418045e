-- The versions that began after the start of 2024, through the start of 2025.
SELECT * FROM (${item_versions}) WHERE valid_from > TIMESTAMP '2024-01-01' AND valid_from <= TIMESTAMP '2025-01-01'
