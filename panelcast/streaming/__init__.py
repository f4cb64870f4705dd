"""Structured Streaming jobs that incrementally update stored tables from a landing directory.

Readings can arrive years late and must still be included, so most jobs have no watermark and accept files in any
order. The rolling mean, site silence and correction jobs depend on arrival time, so they use a watermark and require
files to land in ``received_at`` order. Each job resumes from its checkpoint when restarted with the same output path.
"""
