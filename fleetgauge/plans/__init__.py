"""Batch jobs that compose sources and operators into idempotent steps."""
