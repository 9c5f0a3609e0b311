select msg_id, received_at, topic, 'host/#' as filter from broker_messages
where topic = 'host' or starts_with(topic, 'host/')
