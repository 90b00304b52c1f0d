"""Structured Streaming jobs over the change feed and delivered JSON lines.

Every stream keeps its progress in a checkpoint folder and writes through sinks that
are safe to replay: Spark's file sink (exactly once by its commit log), per-batch
folders overwritten on replay, or replacements of the partitions a batch touches, which
a restart finishes if they were stopped midway. Replaying a batch gives the same table. A stopped stream restarted on the same checkpoint resumes where it stopped.
"""
