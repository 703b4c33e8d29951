date_trunc('hour', ${utc_time($1)})
