-- target: reports.daily_paid_gmv
-- mode: replace
-- Daily valid GMV, paid amount and buyers per brand type over the D-1 order-line snapshot.
SELECT to_date(paid_at) AS pay_date, brand_type, sum(gmv) AS gmv,
       sum(order_goods_amount) AS paid_amount, count(DISTINCT user_id) AS buyer_cnt
FROM (SELECT DISTINCT * FROM {order_lines} WHERE dt = date_sub(:as_of, 1))
WHERE paid_at IS NOT NULL AND is_free_goods = 'N' AND is_zero_amount = 'N'
GROUP BY to_date(paid_at), brand_type
