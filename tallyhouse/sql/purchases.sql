${facts},
purchases AS (SELECT * FROM facts WHERE payment_amount > 0)
