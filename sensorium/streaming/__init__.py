"""Structured Streaming jobs over landing folders of reading files.

Landed files are read as a file stream in arrival order, a bounded number per
micro-batch.  Progress lives in a checkpoint folder, so a stopped job resumes at
the first unprocessed file: no file is read twice or skipped.  Outputs are written
so that replaying a micro-batch after a failure changes nothing.
"""
