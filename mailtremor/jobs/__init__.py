"""Batch jobs that read and write persisted results.

The study and archive jobs can be rerun in their existing directories. The other jobs fail if the
output directory already contains a result.
"""
