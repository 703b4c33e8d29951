-- One row per document of table $1, time key and place; a time key without places gives one row.
WITH hours AS (
    SELECT * EXCLUDE (body), unnest(map_entries(from_json(try_cast(body AS JSON),
        '"MAP(VARCHAR, MAP(VARCHAR, STRUCT(intensidadeVentoKM DOUBLE, temperatura DOUBLE, '
        'radiacao DOUBLE, idDireccVento BIGINT, precAcumulada DOUBLE, intensidadeVento DOUBLE, '
        'humidade DOUBLE, pressao DOUBLE)))"'))) AS hour
    FROM $1
),
places AS (
    SELECT *, unnest(map_entries(hour.value)) AS entry, unnest([1]) AS at_least_once FROM hours
)
SELECT * EXCLUDE (hour, entry, at_least_once),
       hour.key AS time_key, entry.key AS place, entry.value AS observation
FROM places
