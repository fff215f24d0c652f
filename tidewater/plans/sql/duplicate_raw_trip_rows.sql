SELECT *, count(*) AS occurrences FROM yellow_trips GROUP BY ALL HAVING count(*) > 1
