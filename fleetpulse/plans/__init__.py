"""Multi-step jobs: the batch report job, report-request resolution, traffic
statistics files, the real-time leader board and incremental merges."""
