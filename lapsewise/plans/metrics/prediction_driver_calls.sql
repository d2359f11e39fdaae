-- uses: valid_calls, call_group_rows, explanation_entries
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY count(*) DESC, input_name)::INT AS driver_rank,
    input_name, count(*) AS n_appearances, avg(contribution) AS mean_contribution
FROM valid_calls JOIN call_group_rows USING (call_id) JOIN explanation_entries USING (msno, cutoff_date)
WHERE tool = 'get_prediction_summary'
GROUP BY call_id, input_name
QUALIFY driver_rank <= 5
