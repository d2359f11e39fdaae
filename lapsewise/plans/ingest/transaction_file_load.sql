-- uses: delivered_lines
SELECT file_id, line_no,
    f[1] AS msno,
    f[2]::INT AS payment_method_id,
    f[3]::INT AS payment_plan_days,
    f[4]::DECIMAL(12, 2) AS plan_list_price,
    f[5]::DECIMAL(12, 2) AS actual_amount_paid,
    f[6]::INT AS is_auto_renew,
    f[7]::DATE AS transaction_date,
    f[8]::DATE AS membership_expire_date,
    f[9]::INT AS is_cancel
FROM delivered_lines
WHERE file_id NOT IN (SELECT file_id FROM delivered_lines WHERE NOT is_good)
