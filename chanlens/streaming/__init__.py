"""Incremental versions of the jobs on Structured Streaming.

Each job reads its inputs as file streams, keeps its progress in a checkpoint
folder and can be stopped and restarted at any time: a restart resumes from
the last committed batch, so no row is lost or counted twice.
"""
