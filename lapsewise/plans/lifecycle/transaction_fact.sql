SELECT * FROM payment_transactions
QUALIFY row_number() OVER (
    PARTITION BY msno, transaction_date
    ORDER BY membership_expire_date DESC NULLS LAST, is_cancel NULLS LAST, payment_method_id NULLS LAST,
        actual_amount_paid DESC NULLS LAST, payment_plan_days, is_auto_renew DESC NULLS LAST,
        plan_list_price DESC NULLS LAST
) = 1
