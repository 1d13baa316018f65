"""Structured Streaming versions of the jobs, for incremental processing.

No job uses a watermark: late data is always processed, and the final tables do not depend on
arrival order, batch boundaries or restarts.
"""
