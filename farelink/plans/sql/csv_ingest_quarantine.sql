WITH {csv_classified}
SELECT file_id, line_no, fail_reason AS reason
FROM csv_classified WHERE kind = 'quarantined'
