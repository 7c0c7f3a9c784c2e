"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late bills and restated claims must be counted no matter how late they arrive, so a watermark
could never evict streaming state. The jobs therefore keep no state in Spark. Each micro-batch is
aggregated and committed to a stored table under its batch id, which makes replays idempotent.
"""
