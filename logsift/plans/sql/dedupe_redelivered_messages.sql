select msg_id, min(received_at) as received_at, arg_min(client_id, received_at) as client_id,
  arg_min(topic, received_at) as topic, arg_min(payload, received_at) as payload, arg_min(qos, received_at) as qos,
  count(*) as copies, bool_or(dup) as redelivered
from broker_messages
group by msg_id
