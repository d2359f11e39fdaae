-- uses: feature_table, split_rows, numeric_features
WITH cells AS (
    SELECT if(split = 'train', NULL, date_trunc('month', cutoff_date)::DATE) AS cutoff_month, feature, cell,
        if(place IS NULL, NULL, round(try_cast(cell AS DOUBLE), 6)) AS number
    FROM (
        FROM (SELECT msno, cutoff_date, COLUMNS(* EXCLUDE (msno, cutoff_date))::VARCHAR FROM feature_table)
        UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (msno, cutoff_date))))
    )
    LEFT JOIN numeric_features USING (feature)
    LEFT JOIN split_rows USING (msno, cutoff_date)
    WHERE (split = 'train' OR cutoff_date >= DATE '2016-12-01') AND (place IS NOT NULL OR feature IN (
        'bd_is_valid', 'is_auto_renew', 'missing_activity_flag', 'city', 'gender', 'registered_via', 'payment_method_id'
    ))
), deciles AS (
    SELECT feature, [numbers[(j * len(numbers) + 9) // 10] FOR j IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(number ORDER BY number) AS numbers
        FROM cells
        WHERE cutoff_month IS NULL AND number IS NOT NULL
        GROUP BY feature
    )
), bins AS (
    SELECT cutoff_month, feature,
        if(number IS NULL, cell, coalesce(len([e FOR e IN edges IF e < number]), 0)::VARCHAR) AS bin, count(*) AS n
    FROM cells LEFT JOIN deciles USING (feature)
    GROUP BY ALL
), compared AS (
    SELECT month, feature, bin, coalesce(sum(n) FILTER (cutoff_month = month), 0) AS in_month,
        coalesce(sum(n) FILTER (cutoff_month IS NULL), 0) AS in_train
    FROM bins, (SELECT DISTINCT cutoff_month AS month FROM bins WHERE cutoff_month IS NOT NULL)
    WHERE EXISTS (FROM split_rows WHERE split = 'train')
    GROUP BY month, feature, bin
), shares AS (
    SELECT *, greatest(in_month / sum(in_month) OVER (PARTITION BY month, feature), 0.0001) AS p,
        greatest(in_train / sum(in_train) OVER (PARTITION BY month, feature), 0.0001) AS q
    FROM compared
)
SELECT month AS cutoff_month, feature, sum(in_month)::BIGINT AS n, sum(if(bin IS NULL, in_month, 0))::BIGINT AS n_null,
    sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY month, feature
