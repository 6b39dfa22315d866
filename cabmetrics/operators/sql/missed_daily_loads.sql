-- Unbroken stretches of days without a successful run, with their failed runs and last error.
WITH days AS (
    SELECT CAST(unnest(generate_series(MIN(CAST(execution_date AS DATE)), MAX(CAST(execution_date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM pipeline_logs
), missed AS (
    SELECT day FROM days
    WHERE day NOT IN (SELECT CAST(execution_date AS DATE) FROM pipeline_logs WHERE status = 'SUCCESS')
), stretches AS (
    SELECT MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS days
    FROM (SELECT day, day - CAST(ROW_NUMBER() OVER (ORDER BY day) AS INTEGER) AS island FROM missed)
    GROUP BY island
)
SELECT first_day, last_day, days,
       (SELECT COUNT(*) FROM pipeline_logs l WHERE l.status = 'FAILED' AND CAST(l.execution_date AS DATE) BETWEEN first_day AND last_day) AS failed_runs,
       (SELECT l.error_message FROM pipeline_logs l WHERE l.status = 'FAILED' AND CAST(l.execution_date AS DATE) BETWEEN first_day AND last_day
        ORDER BY l.execution_date DESC, l.log_id DESC LIMIT 1) AS last_error
FROM stretches
