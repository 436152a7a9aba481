"""Incremental streaming jobs. Each processes the data that has arrived since its last run, then stops.

None of them uses a watermark, because late-arriving rows must not be dropped.
"""
