-- The latest message of each tournament and player.
-- uses: feed_messages
FROM feed_messages
WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tournament_id, player_id ORDER BY sent_at DESC, message_id DESC) = 1
