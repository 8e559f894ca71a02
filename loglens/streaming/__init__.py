"""Incremental and streaming log jobs with durable progress."""
