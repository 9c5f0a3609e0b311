select env_id, enqueued_at as ingest_ts, epoch_us(enqueued_at) * 1000 as time_ns from envelopes
