-- with: judged_lines
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'wrong_width') AS wrong_width,
       count(*) FILTER (status = 'bad_value') AS bad_value,
       count(*) FILTER (status = 'good') AS good,
       good - count(DISTINCT line) FILTER (status = 'good') AS repeats,
       IF(named = '', NULL, count(*) FILTER (
           status = 'good' AND f[2] <> '' AND '_' || replace(f[2][:7], '-', '_') <> named
       )) AS off_month
FROM (SELECT *, regexp_extract(file_name, '_\d{4}_\d\d') AS named FROM judged_lines)
GROUP BY file_name, named
