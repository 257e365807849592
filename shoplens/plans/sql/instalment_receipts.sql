WITH om AS (
    SELECT order_id, CAST(date_trunc('month', MIN(order_purchase_timestamp)) AS DATE) AS first
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
), paid AS (
    SELECT first, GREATEST(COALESCE(payment_installments, 1), 1) AS n, CAST(payment_value * 100 AS BIGINT) AS cents
    FROM shop_payments JOIN om USING (order_id) WHERE payment_value IS NOT NULL
), receipts AS (
    SELECT first, CAST(first + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
           CASE WHEN k < n - 1 THEN cents // n ELSE cents - (n - 1) * (cents // n) END AS cents
    FROM (SELECT *, unnest(range(n)) AS k FROM paid)
), months AS (SELECT DISTINCT month FROM receipts)
SELECT m.month,
       CAST(COUNT(*) FILTER (WHERE r.month = m.month) AS BIGINT) AS receipts,
       CAST(COALESCE(SUM(r.cents) FILTER (WHERE r.month = m.month), 0) / 100.0 AS DECIMAL(28,2)) AS amount,
       CAST(COALESCE(SUM(r.cents) FILTER (WHERE r.month > m.month AND r.first <= m.month), 0) / 100.0 AS DECIMAL(28,2)) AS outstanding
FROM months m CROSS JOIN receipts r
GROUP BY m.month
