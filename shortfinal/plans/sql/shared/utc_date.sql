${utc_time($1)}::DATE
