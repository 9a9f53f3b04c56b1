"""Structured Streaming jobs: checkpointed, restartable, exactly-once where the sink allows."""
