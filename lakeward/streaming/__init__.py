"""Structured Streaming versions of the trip and zone-feed jobs.

Stateless jobs (validation, quarantine, orphans) append to file sinks, which Spark commits
exactly once per micro-batch using the checkpoint. Stateful jobs keep their aggregation state in
the checkpointed state store and write each micro-batch's updated groups to a changelog
partitioned by batch id; a replayed batch overwrites its own partition, and the current result
is the latest row per group. No watermark drops rows for lateness.
"""
