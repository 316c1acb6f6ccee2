"""Streaming jobs that incrementally update tables as data arrives.

No stream uses a watermark, because corrections can arrive years late and must still be applied. Each converges to the
result of its batch counterpart regardless of input order or batching, and resumes from its checkpoint on restart.
"""
