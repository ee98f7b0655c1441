"""Validation and scoring of logged scoring requests, in batch and as a stream."""
