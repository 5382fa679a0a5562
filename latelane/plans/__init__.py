"""Batch jobs: each reads its inputs, runs operators, validates the result and publishes it."""
