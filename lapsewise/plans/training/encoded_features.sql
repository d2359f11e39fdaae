-- uses: feature_table, numeric_cells, preprocessor_fit
WITH numbers AS (
    SELECT msno, cutoff_date, split, list((coalesce(value, median) - mean) / if(sd = 0, 1, sd) ORDER BY place) AS scaled
    FROM numeric_cells JOIN preprocessor_fit USING (feature)
    GROUP BY ALL
), named AS (
    SELECT numbers.*,
        [coalesce(flag, 0) FOR flag IN [bd_is_valid::INT, is_auto_renew, missing_activity_flag::INT]] AS flags,
        [
            'cat__city_' || coalesce(city::VARCHAR, 'missing'),
            'cat__gender_' || coalesce(gender, 'missing'),
            'cat__registered_via_' || coalesce(registered_via::VARCHAR, 'missing'),
            'cat__payment_method_id_' || coalesce(payment_method_id::VARCHAR, 'missing')
        ] AS names
    FROM numbers JOIN feature_table USING (msno, cutoff_date)
)
SELECT * EXCLUDE (names, seen), [name FOR name IN names IF list_contains(seen, name)] AS categories
FROM (SELECT *, (SELECT list_distinct(flatten(list(names))) FROM named WHERE split = 'train') AS seen FROM named)
