-- uses: enrich_transactions
WITH activity AS (
    SELECT *, year_month = '2025-07' AS this_month,
           account_id IS NOT NULL AND account_name IS NOT NULL AS named,
           dense_rank() OVER (ORDER BY budget_id, account_id, account_name) AS account
    FROM enrich_transactions
    WHERE deleted IS FALSE AND transaction_type <> 'transfer'
), weighed AS (
    SELECT *,
           sum(amount_spent) OVER (PARTITION BY account, payee_name) AS payee_spend,
           count(*) OVER (PARTITION BY account, payee_name) AS payee_rows,
           sum(amount_spent) OVER (PARTITION BY account, category_name) AS category_spend,
           sum(amount_spent) OVER (PARTITION BY account, category_name, this_month) AS month_spend
    FROM activity
), profiles AS (
    SELECT budget_id, account_id, account_name,
           sum(amount_spent) AS spend, count(*) AS uses, max(date) AS newest, min(date) AS oldest,
           first({'name': payee_name, 'figure': payee_spend} ORDER BY payee_spend DESC NULLS FIRST, payee_name)
               FILTER (named AND payee_name IS NOT NULL) AS payee,
           first({'name': payee_name, 'figure': payee_rows} ORDER BY payee_rows DESC, payee_name)
               FILTER (named AND payee_name IS NOT NULL) AS usual,
           first({'name': payee_name, 'figure': amount_spent, 'date': date} ORDER BY date DESC NULLS FIRST, id)
               FILTER (named) AS latest,
           sum(amount_spent) FILTER (named AND this_month) AS spend_now,
           count(*) FILTER (named AND this_month) AS uses_now,
           first({'name': category_name, 'figure': category_spend}
                 ORDER BY category_spend DESC NULLS FIRST, category_name)
               FILTER (named AND category_name IS NOT NULL) AS category,
           first({'name': category_name, 'figure': month_spend}
                 ORDER BY month_spend DESC NULLS FIRST, category_name)
               FILTER (named AND this_month AND category_name IS NOT NULL) AS category_now
    FROM weighed GROUP BY ALL
)
SELECT budget_id, account_id, account_name,
       spend::DECIMAL(28, 2) AS total_lifetime_spend, uses AS total_lifetime_transaction_count,
       newest AS last_used_date, oldest AS first_used_date,
       (DATE '2025-07-20' - newest)::INT AS days_since_last_use,
       payee.name AS top_payee_name, payee.figure::DECIMAL(28, 2) AS top_payee_spend,
       usual.name AS top_payee_by_count_name, usual.figure AS top_payee_by_count_transactions,
       latest.name AS last_transaction_payee_name, latest.figure AS last_transaction_amount,
       latest.date AS last_transaction_date,
       coalesce(spend_now, 0)::DECIMAL(28, 2) AS current_month_spend, uses_now AS current_month_transaction_count,
       category.name AS top_category_all_time, category.figure::DECIMAL(28, 2) AS top_category_all_time_spend,
       category_now.name AS top_category_current_month,
       category_now.figure::DECIMAL(28, 2) AS top_category_current_month_spend
FROM profiles
