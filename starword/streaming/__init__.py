"""Structured Streaming jobs that update results incrementally as files arrive.

Each stream stores its tables and checkpoint in one output directory, and resumes from the
checkpoint when restarted on that directory. No stream uses a watermark: ratings can arrive years
late and must still be included, so the final result always equals the batch result.
"""
