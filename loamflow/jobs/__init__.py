"""Batch jobs that write and maintain tables. Input and output paths are passed as arguments."""
