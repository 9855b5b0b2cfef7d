"""Batch jobs that validate their input and write their results under an output directory."""
