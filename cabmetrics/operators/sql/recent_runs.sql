-- The 10 latest loader runs.
SELECT * FROM pipeline_logs ORDER BY execution_date DESC, log_id DESC LIMIT 10
