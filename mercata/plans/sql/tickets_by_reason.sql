-- target: reports.tickets_by_reason
-- mode: replace
-- After-sales tickets per month of payment and first-level reason on D-1.
SELECT date_format(paid_at, 'yyyy-MM') AS month,
       coalesce(gd_cate_level1_name, 'Others') AS reason, count(*) AS tickets,
       count(DISTINCT order_sn) AS orders
FROM (SELECT DISTINCT * FROM {tickets} WHERE dt = date_sub(:as_of, 1))
GROUP BY 1, 2
