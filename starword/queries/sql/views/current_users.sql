WITH latest AS (
    SELECT user_id, arg_max_null(gender, line_no) AS given_gender, arg_max(age, line_no) AS age,
           arg_max_null(occupation, line_no) AS occupation
    FROM users
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       CASE WHEN upper(given_gender) IN ('M', 'F') THEN upper(given_gender) ELSE 'other' END AS gender,
       CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35' WHEN age <= 50 THEN '35-50'
            WHEN age > 50 THEN '50+' ELSE 'unknown' END AS age_group
FROM latest
