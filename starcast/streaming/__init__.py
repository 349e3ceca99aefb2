"""Structured Streaming jobs.

Each job processes all data that has arrived since its last run and then stops. Rerunning it with
the same ``output_dir`` resumes from its checkpoint.
"""
