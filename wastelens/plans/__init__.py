"""Multi-step jobs: reports, report requests, feed loading and merging."""
