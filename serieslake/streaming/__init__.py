"""Streaming jobs that update tables incrementally.

Valid rows can arrive weeks late, so watermarks are opt-in. Each micro-batch is reduced and then
merged into a table using an idempotent, order-independent rule, such as keeping the latest point.
Spark checkpoints progress and replays an unfinished batch on restart, which is safe with such a
merge. Results are therefore independent of batch boundaries, arrival order and restarts.
"""
