WITH split AS (
    SELECT line || ',' AS text,
           regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM zone_lines
), unquoted AS (
    SELECT [
        nullif(IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN raw
    ] AS f
    FROM split
    WHERE len(raw) = 4 AND array_to_string(raw, ',') || ',' = text
), versions AS (
    SELECT DISTINCT try_cast(f[1] AS BIGINT) AS locationid,
           f[2] AS borough, f[3] AS zone_name, f[4] AS service_zone
    FROM unquoted
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+')
)
SELECT * FROM versions
WHERE locationid IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY locationid) = 1
