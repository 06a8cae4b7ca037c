"""Structured Streaming jobs over landed point-of-sale lines.

Each job reads the sales table as a file stream and handles every micro-batch with
``foreachBatch``. A batch's outputs are written to ``batch_id=N/attempt=<id>`` folders
under the session's checkpoint folder; readers take one committed attempt (one with
Spark's ``_SUCCESS`` marker) per batch. A batch replayed after a failure therefore
adds a second, identical attempt instead of a second copy of its rows, so results are
exactly-once without deleting anything, and progress (the stream checkpoint) and
partial aggregates survive restarts.
"""
