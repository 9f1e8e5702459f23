WITH named AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM branch_landings
), dated AS (
    SELECT string_split(path, '/')[2] AS branch,
           CASE WHEN regexp_full_match(regexp_extract(file_name, '_([^_.]*)\.[^_]*$', 1), '[0-9]{8}')
                THEN CAST(try_strptime(regexp_extract(file_name, '_([^_.]*)\.[^_]*$', 1), '%d%m%Y') AS DATE) END AS batch_date
    FROM named
    WHERE file_name LIKE '%.txt' AND len(string_split(path, '/')) > 2
), sent AS (
    SELECT DISTINCT branch, batch_date FROM dated WHERE batch_date IS NOT NULL
), days AS (
    SELECT batch_date, count(*) AS sent_by FROM sent GROUP BY batch_date
)
SELECT b.branch, d.batch_date, d.sent_by, max(s.batch_date) AS last_sent
FROM (SELECT DISTINCT branch FROM sent) b
CROSS JOIN days d
JOIN sent s ON s.branch = b.branch AND s.batch_date < d.batch_date
WHERE NOT EXISTS (SELECT 1 FROM sent x WHERE x.branch = b.branch AND x.batch_date = d.batch_date)
GROUP BY b.branch, d.batch_date, d.sent_by
