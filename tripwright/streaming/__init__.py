"""Incremental jobs on Structured Streaming: each run loads only files not loaded before.

All of them read a watched folder with the file source, keep their progress in a
checkpoint folder, and run with ``trigger(availableNow=True)``: a run processes every file
that has arrived, in bounded batches, and stops.  Running again after a stop or failure
resumes from the checkpoint without losing or repeating files.
"""
