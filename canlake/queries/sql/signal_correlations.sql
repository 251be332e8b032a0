WITH levels AS (
    SELECT file_name, ats // 1000000 - (ats % 1000000 < 0)::INTEGER AS epoch_second,
           common_signal_name AS name, max(value) AS level
    FROM {{signal_points}}
    GROUP BY ALL
)
SELECT a.name AS signal_a, b.name AS signal_b, count(*) AS shared_seconds,
       if(min(a.level) < max(a.level) AND min(b.level) < max(b.level), corr(a.level, b.level), NULL) AS correlation
FROM levels a JOIN levels b USING (file_name, epoch_second)
WHERE a.name < b.name
GROUP BY 1, 2
HAVING count(*) >= 30
