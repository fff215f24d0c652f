WITH chosen AS (
  SELECT feed, page_no, body FROM ride_pages WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY feed, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1),
ends AS (
  SELECT feed, min(page_no) AS end_page FROM chosen WHERE regexp_matches(body, '^\s*\[\s*\]\s*$') GROUP BY feed),
feeds AS (SELECT feed, count(*) FILTER (WHERE http_status <> 200) AS failed_fetches FROM ride_pages GROUP BY feed),
feed_status AS (
  SELECT f.feed, e.end_page, f.failed_fetches,
         e.end_page IS NULL
         OR (SELECT count(*) FROM chosen c WHERE c.feed = f.feed AND c.page_no >= 1 AND c.page_no < e.end_page)
            = e.end_page - 1 AS complete
  FROM feeds f LEFT JOIN ends e USING (feed))
SELECT s.feed, s.end_page, s.end_page - 1 AS pages_used, s.failed_fetches,
  coalesce((SELECT sum(json_array_length(c.body)) FROM chosen c
            WHERE c.feed = s.feed AND s.complete AND c.page_no >= 1 AND (s.end_page IS NULL OR c.page_no < s.end_page)), 0)
    AS records,
  (SELECT count(DISTINCT p.page_no) FROM ride_pages p WHERE p.feed = s.feed AND p.page_no > s.end_page) AS ignored_pages
FROM feed_status s
