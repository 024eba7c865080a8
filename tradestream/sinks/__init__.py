"""Output sinks. Table writes are idempotent per batch."""
