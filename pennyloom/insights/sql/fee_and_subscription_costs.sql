-- uses: enrich_transactions, spend_rows
WITH labelled AS (
    SELECT budget_id, year, year_month, coalesce(amount_spent, 0) AS spent, fee_category <> 'other' AS fee,
           subscription_category <> 'other' AS subscription, credit_card_fee_category <> 'other' AS card
    FROM enrich_transactions WHERE id IN (SELECT id FROM spend_rows WHERE date IS NOT NULL)
), months AS (
    SELECT budget_id, year, year_month, sum(spent)::DECIMAL(28, 2) AS total_spend,
           sum(if(fee, spent, 0))::DECIMAL(28, 2) AS recurring_fees,
           sum(if(subscription, spent, 0))::DECIMAL(28, 2) AS subscriptions,
           sum(if(card, spent, 0))::DECIMAL(28, 2) AS card_fees,
           sum(if(fee OR subscription OR card, spent, 0))::DECIMAL(28, 2) AS committed
    FROM labelled GROUP BY ALL
)
SELECT * EXCLUDE (year), committed::DOUBLE / nullif(total_spend::DOUBLE, 0) AS committed_share,
       (sum(committed) OVER (PARTITION BY budget_id, year ORDER BY year_month))::DECIMAL(28, 2)
           AS committed_year_to_date
FROM months
