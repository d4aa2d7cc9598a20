-- Deposit amounts per order, over rows flagged as deposits.
SELECT offer_id, sum(amount) AS total, count(*) AS deposits
FROM deposits
WHERE is_deposit AND offer_id IS NOT NULL
GROUP BY offer_id
