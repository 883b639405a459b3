-- Stands in for the table, so that the definitions after it see only some of the uploads.
FROM $source
