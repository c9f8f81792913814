"""Structured Streaming versions of the cleaning and reporting jobs.

Landing folders are read as file streams; every stream keeps its progress
in a checkpoint folder and writes each micro-batch into its own output
folder, replacing that folder if the micro-batch is replayed after a
failure.  Outputs are therefore exactly once, and a stopped stream resumes
from its checkpoint.  Nothing is held in a state store: each micro-batch is added
up by itself, and readers add up the figures of all micro-batches.
"""
