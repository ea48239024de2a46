-- Archive rows restricted to the seven post fields.
SELECT author_id, conversation_id, created_at, id, in_reply_to_user_id, public_metrics, text FROM post_archive
