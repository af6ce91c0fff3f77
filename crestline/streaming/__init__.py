"""Structured Streaming jobs for the quote feed. Each job resumes from a checkpoint."""
