CASE WHEN strftime(try_strptime($1, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = $1
     THEN try_strptime($1, '%Y-%m-%dT%H:%M') END
