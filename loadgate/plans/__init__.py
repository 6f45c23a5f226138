"""Idempotent end-to-end batch jobs that read inputs, evaluate them and publish results."""
