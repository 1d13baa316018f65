"""Run individual steps of the main jobs against a full directory of tables.

Use these to find the step where a specimen is dropped from an output or a delete removes more rows
than expected. They call the same functions as the jobs.
"""
