list_count(${measures}) > 0
