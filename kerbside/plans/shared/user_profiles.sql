-- uses: user_features
SELECT
    user_id, user_features.* EXCLUDE (user_id), age, gender,
    year(try_strptime(regexp_extract(signup_date, '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d'))::INTEGER AS signup_year
FROM user_features FULL JOIN users_static USING (user_id)
