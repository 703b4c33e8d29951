make_timestamp(($1)::BIGINT * 1000000)
