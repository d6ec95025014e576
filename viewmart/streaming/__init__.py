"""Structured Streaming jobs that update results incrementally as data arrives.

Every job takes a ``state`` directory for its checkpoint and returns the running query. Without ``every`` it processes
the available data and stops; restarting it with the same directory resumes from the checkpoint. With ``every`` set to
a trigger interval (e.g. "1 minute") it keeps running.

No job sets a watermark: views can arrive weeks late or be dated decades in the future, and either would cause a
watermark to drop valid views. Every sink is idempotent, so a batch retried after a failure is not double-counted.
"""
