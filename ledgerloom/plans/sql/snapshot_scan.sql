SELECT id AS seq, order_user_id FROM bonus_users
