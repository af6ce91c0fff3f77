"""Batch jobs that read from input paths and maintain tables under an output path."""
