-- uses: user_profiles
SELECT
    user_id,
    coalesce(COLUMNS('^(total_|avg_|max_|most_common_hour|most_common_day)|_ratio$'), -1),
    most_common_event,
    coalesce(COLUMNS('_variance$|^age$'), -1),
    gender,
    coalesce(signup_year, -1) AS signup_year
FROM user_profiles
