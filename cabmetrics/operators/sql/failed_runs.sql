-- Every failed loader run, newest first.
SELECT * FROM pipeline_logs WHERE status = 'FAILED' ORDER BY execution_date DESC, log_id DESC
