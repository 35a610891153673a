WITH board AS $market_board
SELECT live.market, live.segment, live.current_value AS live_subs,
       sold.today AS orders_today, sold.yesterday AS orders_yesterday, sold.this_month AS orders_this_month
FROM board live
LEFT JOIN (FROM board WHERE market = 'us' AND metric = 'orders') sold USING (market, segment)
WHERE live.metric = 'live_subs'
