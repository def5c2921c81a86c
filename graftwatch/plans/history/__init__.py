"""Document change history across deliveries, and the stored tables that track it."""
