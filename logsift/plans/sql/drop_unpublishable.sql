select msg_id, received_at, topic, payload from broker_messages
where length(topic) > 0 and length(payload) > 0
