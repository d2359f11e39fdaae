-- uses: current_risk, review_queues
WITH found AS (SELECT msno, if(count(*) = 2, 'both', min(ranking)) AS found_by FROM review_queues GROUP BY msno)
SELECT count(*) AS n_current,
    sum(revenue_exposure_30d)::DECIMAL(24, 2) AS total_exposure,
    greatest(1, count(*) // 20) AS k,
    count(*) FILTER (found_by = 'both') AS n_overlap,
    n_overlap / k AS overlap_share,
    avg(expected_next_renewal_value_30d) FILTER (found_by = 'probability') AS mean_value_probability_only,
    avg(expected_next_renewal_value_30d) FILTER (found_by = 'exposure') AS mean_value_exposure_only,
    avg(expected_next_renewal_value_30d) AS mean_value_all
FROM current_risk LEFT JOIN found USING (msno)
