-- uses: top_engaged_users
SELECT * FROM top_engaged_users
