SELECT id, order_user_id FROM bonus_users WHERE id > 1000 ORDER BY id LIMIT 500
