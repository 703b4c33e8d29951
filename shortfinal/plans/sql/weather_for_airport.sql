SELECT * EXCLUDE (airport) FROM ${dedup_weather} WHERE airport = 'LIS'
