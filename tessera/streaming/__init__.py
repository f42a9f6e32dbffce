"""Structured Streaming versions of the telemetry reports.

Every job reads a folder of ping arrival files (parquet, the ping schema) as a
stream, one or more files per trigger in arrival order, keeps its progress in a
checkpoint folder so that a restarted job resumes without reading a file twice,
and writes to an output folder.  ``trigger="available"`` processes what is
there and stops; a processing-time string (``"20 seconds"``) keeps running.
"""
