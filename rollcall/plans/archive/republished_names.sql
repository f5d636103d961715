-- What must be read back from the republished messages.
SELECT message_id, "timestamp", group_name, event_name FROM $flat_messages
