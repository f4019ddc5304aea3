SELECT
    id,
    @text(user_id) AS user_id,
    @text(name) AS name,
    @text(phone_number) AS phone_number,
    @text(homeclub) AS homeclub,
    @text(timezone_homeclub) AS timezone_homeclub,
    @time(membership_expired_date) AS membership_expired_date,
    @spells(is_deleted, true) AS is_deleted
FROM user_logs
