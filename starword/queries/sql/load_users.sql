SELECT user_id, gender, age,
       CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35' WHEN age <= 50 THEN '35-50'
            WHEN age > 50 THEN '50+' END AS age_group,
       occupation, zip
FROM delivered_users
