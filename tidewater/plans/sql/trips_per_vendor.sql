SELECT VendorID, count(*) AS trips FROM yellow_trips GROUP BY 1
