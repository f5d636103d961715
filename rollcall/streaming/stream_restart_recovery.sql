SELECT *, 0::BIGINT AS repeated_log_rows FROM $rsvp_stream_job
