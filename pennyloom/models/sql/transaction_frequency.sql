-- uses: enrich_transactions
WITH purchases AS (
    SELECT *, lag(date) OVER (PARTITION BY budget_id, category_name ORDER BY date, id DESC) AS last_date
    FROM enrich_transactions
    WHERE year >= 2020 AND regexp_matches(lower(category_name), 'haircut|gas')
)
SELECT budget_id, id, date, last_date, (date - last_date)::INT AS days_between,
       if(day >= day(last_date),
          date_diff('month', last_date, date) + (day - day(last_date)) / 30.4375::DOUBLE,
          date_diff('month', last_date, date) - 1 + (last_day(last_date) - last_date + day) / 30.4375::DOUBLE
       ) AS months_between,
       category_name, amount, amount_spent
FROM purchases
