-- uses: stage_transactions, category_labels
WITH priced AS (
    SELECT *, CAST(sign(amount) * ((abs(amount::HUGEINT) + 5) // 10) AS DECIMAL(20, 0)) * 0.01 AS dollars
    FROM stage_transactions
)
SELECT budget_id, id, date,
       date - (day(date) - 1)::INT AS first_day_of_month,
       date - (isodow(date) - 1)::INT AS first_day_of_week,
       strftime(date, '%Y-%m') AS year_month,
       year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       rpad(dayname(date), 9, ' ') AS day_of_week,
       dollars::DECIMAL(18, 2) AS amount,
       (-dollars)::DECIMAL(18, 2) AS amount_spent,
       * EXCLUDE (budget_id, id, date, amount, dollars, load_timestamp),
       CASE WHEN starts_with(lower(payee_name), 'transfer') THEN 'transfer'
            WHEN regexp_matches(lower(payee_name), 'interest|sav increase int paid') THEN 'interest'
            ELSE 'non-transfer' END AS transaction_type,
       if(category_name IN (SELECT category_name FROM category_labels WHERE rule_kind = 'recurring_fee'),
          'recurring fees', 'other') AS fee_category,
       if(category_name IN (SELECT category_name FROM category_labels WHERE rule_kind = 'subscription'),
          'subscription', 'other') AS subscription_category,
       if(contains(category_name, '💳'), 'credit card fee', 'other') AS credit_card_fee_category,
       timezone('America/Chicago', load_timestamp) AS load_timestamp_ct
FROM priced
