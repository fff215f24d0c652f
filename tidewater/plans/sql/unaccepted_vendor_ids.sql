SELECT vendorid, count(*) AS rows FROM stg
WHERE vendorid IS NOT NULL AND vendorid NOT IN (1, 2) GROUP BY 1
