SELECT * EXCLUDE (archived_rows) FROM $rsvp_stream_job
