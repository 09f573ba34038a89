"""Batch jobs that write tables under an `output` folder and are safe to rerun if interrupted."""
