SELECT * FROM crisis_trend_rows
