"""Streaming jobs that incrementally update tables as export lines arrive.

Each job reads an export's raw lines table as a stream, processes all available data, and returns
the stored result. When rerun with the same ``output_dir``, it resumes from its checkpoint and
processes only new data. Results are independent of batch boundaries, arrival order and restarts.

Lines may arrive weeks late and must still be included, so no job uses a watermark or evicts state.
"""
