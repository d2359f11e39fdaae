-- The numeric model features, and the place of each in the encoding.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'bd', 'payment_plan_days', 'plan_list_price', 'actual_amount_paid', 'discount', 'tenure_since_registration_days',
    'prior_renewal_count', 'prior_cancellation_count', 'distinct_payment_methods_used', 'prior_plan_changes',
    'total_secs_7d', 'total_secs_30d', 'total_secs_90d', 'num_unq_30d', 'active_days_7d', 'active_days_30d',
    'active_days_90d', 'days_since_last_activity', 'activity_ratio_7d_to_30d_avg', 'share_plays_98_5plus_30d',
    'share_plays_below25_30d'
] AS names)
