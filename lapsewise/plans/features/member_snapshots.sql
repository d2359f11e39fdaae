-- uses: snapshot_labels, customer_dimension
SELECT msno, cutoff_date, spell_id, spell_start, churn, label_censored,
    city, bd, bd_is_valid, gender, registered_via,
    (cutoff_date - registration_init_time)::INT AS tenure_since_registration_days,
    payment_plan_days, plan_list_price, actual_amount_paid, plan_list_price - actual_amount_paid AS discount,
    is_auto_renew, payment_method_id
FROM snapshot_labels JOIN customer_dimension USING (msno)
