SELECT file_id, snapshot_date, status,
       CASE WHEN status = 'missing_column' THEN absent ELSE [] END AS missing_columns,
       CASE WHEN status = 'ok' THEN count(*) - 1 END AS records,
       CASE WHEN status = 'ok' THEN count(*) FILTER (len(fields) < len(header)) END AS short_records
FROM csv_files LEFT JOIN csv_records USING (file_id)
GROUP BY file_id, snapshot_date, status, absent
