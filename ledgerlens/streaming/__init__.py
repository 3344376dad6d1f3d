"""Structured Streaming jobs: the running master aggregate and its dashboard.

The master is a complete-mode streaming aggregate kept in the state store
under a checkpoint; it is never evicted and has no watermark, so late rows of
any age update their own month.  Reports cannot be chained as a second
streaming aggregate, so each micro-batch's complete state is handed to a
``foreachBatch`` callback that stores it and publishes the reports.
"""
