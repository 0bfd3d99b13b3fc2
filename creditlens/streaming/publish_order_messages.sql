-- Purchase rows as messages: key uid, value 'uid,price,discount' with ten decimals, nulls as empty text.
SELECT uid AS key,
       coalesce(uid, '') || ',' || coalesce(cast(price AS VARCHAR), '') || ',' || coalesce(cast(discount AS VARCHAR), '') AS value
FROM purchases
