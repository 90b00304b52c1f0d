"""Runnable jobs: each reads the stored tables under a base folder and returns or writes
the result of one question, wiring the sources to the operators."""
