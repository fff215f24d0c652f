SELECT vendorid, pickup_datetime, dropoff_datetime, count(*) AS occurrences
FROM stg
WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
