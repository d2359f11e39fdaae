SELECT scenario_id,
    if(active_days_30d < active_days_7d, ['days_30_below_7'], [])
    || if(active_days_90d < active_days_30d, ['days_90_below_30'], [])
    || if(hours_30d < hours_7d, ['hours_30_below_7'], [])
    || if(hours_90d < hours_30d, ['hours_90_below_30'], [])
    || if(active_days_7d > 0 AND days_since_last_activity > 7, ['active_but_absent'], []) AS problems,
    len(problems) = 0 AS is_plausible
FROM risk_scenarios
