-- Total discount per uid; null when all discounts of the uid are null.
SELECT uid, sum(discount) AS discount_sum
FROM purchases
GROUP BY uid
