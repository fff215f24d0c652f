WITH chosen AS (
  SELECT feed, page_no, body FROM ride_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY feed, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1),
ends AS (
  SELECT feed, min(page_no) AS end_page FROM chosen WHERE regexp_matches(body, '^\s*\[\s*\]\s*$') GROUP BY feed),
feed_status AS (
  SELECT f.feed, e.end_page,
         e.end_page IS NULL
         OR (SELECT count(*) FROM chosen c WHERE c.feed = f.feed AND c.page_no >= 1 AND c.page_no < e.end_page)
            = e.end_page - 1 AS complete
  FROM (SELECT DISTINCT feed FROM ride_pages) f LEFT JOIN ends e USING (feed)),
used AS (
  SELECT c.feed, c.page_no, c.body FROM chosen c JOIN feed_status s USING (feed)
  WHERE s.complete AND c.page_no >= 1 AND (s.end_page IS NULL OR c.page_no < s.end_page)),
elements AS (
  SELECT feed, unnest(from_json(body, '[{"vendor_name": "VARCHAR", "Trip_Pickup_DateTime": "VARCHAR",
      "Trip_Dropoff_DateTime": "VARCHAR", "Passenger_Count": "DOUBLE", "Trip_Distance": "DOUBLE",
      "Start_Lon": "DOUBLE", "Start_Lat": "DOUBLE", "Rate_Code": "VARCHAR", "store_and_forward": "VARCHAR",
      "End_Lon": "DOUBLE", "End_Lat": "DOUBLE", "Payment_Type": "VARCHAR", "Fare_Amt": "DOUBLE",
      "surcharge": "DOUBLE", "mta_tax": "DOUBLE", "Tip_Amt": "DOUBLE", "Tolls_Amt": "DOUBLE",
      "Total_Amt": "DOUBLE"}]')) AS r
  FROM used)
SELECT feed, r.vendor_name AS vendor_name,
  timezone('UTC', try_strptime(r.Trip_Pickup_DateTime, '%Y-%m-%d %H:%M:%S')) AS trip_pickup_date_time,
  timezone('UTC', try_strptime(r.Trip_Dropoff_DateTime, '%Y-%m-%d %H:%M:%S')) AS trip_dropoff_date_time,
  CAST(round(r.Passenger_Count) AS BIGINT) AS passenger_count, r.Trip_Distance AS trip_distance,
  r.Start_Lon AS start_lon, r.Start_Lat AS start_lat, r.Rate_Code AS rate_code,
  r.store_and_forward AS store_and_forward, r.End_Lon AS end_lon, r.End_Lat AS end_lat,
  r.Payment_Type AS payment_type, r.Fare_Amt AS fare_amt, r.surcharge AS surcharge, r.mta_tax AS mta_tax,
  r.Tip_Amt AS tip_amt, r.Tolls_Amt AS tolls_amt, r.Total_Amt AS total_amt
FROM elements
