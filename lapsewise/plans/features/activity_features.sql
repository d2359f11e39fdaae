-- uses: snapshot_labels
WITH earlier AS (
    SELECT s.msno, cutoff_date, cutoff_date - log_date AS ago, l.* EXCLUDE (msno)
    FROM snapshot_labels s LEFT JOIN user_logs l ON l.msno = s.msno AND log_date < cutoff_date
), totals AS (
    SELECT msno, cutoff_date,
        coalesce(sum(total_secs) FILTER (ago <= 7), 0)::DECIMAL(22, 1) AS total_secs_7d,
        coalesce(sum(total_secs) FILTER (ago <= 30), 0)::DECIMAL(22, 1) AS total_secs_30d,
        coalesce(sum(total_secs) FILTER (ago <= 90), 0)::DECIMAL(22, 1) AS total_secs_90d,
        coalesce(sum(num_unq) FILTER (ago <= 30), 0)::BIGINT AS num_unq_30d,
        count(*) FILTER (ago <= 7) AS active_days_7d,
        count(*) FILTER (ago <= 30) AS active_days_30d,
        count(*) FILTER (ago <= 90) AS active_days_90d,
        max(log_date) AS last_activity_date,
        sum(num_985::DOUBLE + num_100) FILTER (ago <= 30) AS plays_98_5plus_30d,
        sum(num_25::DOUBLE) FILTER (ago <= 30) AS plays_below25_30d,
        sum(num_25::DOUBLE + num_50 + num_75 + num_985 + num_100) FILTER (ago <= 30) AS total_plays_30d,
        count(log_date) = 0 AS missing_activity_flag,
        min(ago)::INT AS days_since_last_activity
    FROM earlier
    GROUP BY msno, cutoff_date
)
SELECT *,
    if(total_secs_30d > 0, (total_secs_7d / 7) / (total_secs_30d / 30), NULL) AS activity_ratio_7d_to_30d_avg,
    if(total_plays_30d > 0, plays_98_5plus_30d / total_plays_30d, NULL) AS share_plays_98_5plus_30d,
    if(total_plays_30d > 0, plays_below25_30d / total_plays_30d, NULL) AS share_plays_below25_30d
FROM totals
