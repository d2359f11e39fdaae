-- uses: scored_rows
SELECT b::INT AS score_bin, count(*) AS n, avg(score) AS mean_score, avg(churn) AS observed_churn_rate
FROM scored_rows JOIN range(10) bins(b) ON score >= b / 10 AND score < (b + 1) / 10
WHERE split = 'test'
GROUP BY b
