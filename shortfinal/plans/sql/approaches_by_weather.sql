SELECT airport,
       CASE WHEN intensidadeventokm IS NULL OR intensidadeventokm < 0 THEN 'unknown'
            WHEN intensidadeventokm < 15 THEN 'light'
            WHEN intensidadeventokm < 30 THEN 'moderate' ELSE 'strong' END AS wind,
       CASE WHEN precacumulada IS NULL OR precacumulada < 0 THEN 'unknown'
            WHEN precacumulada = 0 THEN 'dry' ELSE 'wet' END AS rain,
       count(*) AS approaches, avg(nullif(duration_seconds, 0)) AS mean_duration,
       avg(last_airborne_velocity) AS mean_final_velocity,
       avg(mean_vertical_rate) AS mean_descent_rate
FROM ${analytical}
GROUP BY ALL
