"""Structured Streaming jobs: continuous cleaning, forecast answering and
daily summaries, each restartable from its checkpoint without loss or
repeats, plus the batch merge of late deliveries into the clean table."""
