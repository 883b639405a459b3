-- uses: verdicts
SELECT export_cells.*, account_id, export_date FROM export_cells JOIN verdicts USING (version_id) WHERE to_load
