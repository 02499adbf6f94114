-- uses: enrich_transactions, spend_rows
WITH days AS (
    SELECT budget_id, payee_name, category_name, date, sum(amount_spent)::DECIMAL(28, 2) AS price
    FROM enrich_transactions SEMI JOIN spend_rows USING (id)
    WHERE amount_spent > 0 AND date IS NOT NULL
      AND (subscription_category = 'subscription' OR fee_category = 'recurring fees')
    GROUP BY ALL
), changes AS (
    SELECT * EXCLUDE (price), lag(price) OVER service AS old_price, price AS new_price
    FROM days WINDOW service AS (PARTITION BY budget_id, payee_name, category_name ORDER BY date)
    QUALIFY old_price = lag(price, 2) OVER service AND price <> old_price
)
SELECT *, (new_price - old_price)::DOUBLE / old_price::DOUBLE AS change FROM changes
