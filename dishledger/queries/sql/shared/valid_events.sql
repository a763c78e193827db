SELECT * FROM loyalty_events WHERE is_valid
