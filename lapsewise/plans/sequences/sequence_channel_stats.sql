-- uses: sequence_tensor
WITH cells AS (
    SELECT unnest(['num_25', 'num_50', 'num_75', 'num_985', 'num_100', 'num_unq', 'total_secs']) AS channel,
        unnest(range(7))::INT AS channel_index, ln(1 + greatest(unnest(day)::DOUBLE, 0)) AS logged
    FROM (SELECT unnest(activity) AS day FROM sequence_tensor WHERE split = 'train')
)
SELECT channel, channel_index, count(*) AS n_cells, avg(logged) AS mean, stddev_pop(logged) + 0.000001 AS sd
FROM cells
GROUP BY ALL
