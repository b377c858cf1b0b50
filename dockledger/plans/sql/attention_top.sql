-- uses: attention_queue
SELECT * FROM attention_queue WHERE queue_position <= 25
