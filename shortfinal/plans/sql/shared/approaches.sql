WITH landed_rows AS ${approach_rows}
SELECT * FROM ${summaries(landed_rows)}
