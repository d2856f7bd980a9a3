"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job reads new files from a ``source`` folder or, if none is given, backfills by replaying its input
table in arrival order. It stops once all available data is processed. Rerunning it with the same ``target``
resumes from its checkpoint. Results do not depend on micro-batch boundaries or on how late a row arrives.
"""
