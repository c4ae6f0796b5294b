"""Structured Streaming forms of the batch jobs.

Each job reads a feed folder as a file stream, keeps its state in the checkpoint, and
writes every micro-batch to a folder named by the batch id with overwrite, so a
replayed batch rewrites the same files. Results equal the batch jobs' results.
"""
