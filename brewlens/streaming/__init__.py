"""Write feeds applied continuously with Structured Streaming.

Each feed is read as a file stream and handled in micro-batches with
``foreachBatch``. A batch commits its effects as appends to published tables
(``sources.publish``) under a token naming the batch, and records the request
ids it applied. After a stop, Spark replays the unfinished batch; appends whose
token is already committed are skipped, and requests already applied are
filtered out, so every request takes effect once however often it is
delivered. Served tables are merged on read: the stored base plus the appended
changes.
"""
