"""Streaming results that are updated incrementally as files arrive.

Each result is a class wrapping a :class:`~cinetally.streaming.job.StreamJob`. ``start`` launches
its queries, and ``read`` returns its latest committed table, from this or any other application.

Results are independent of arrival order and batch boundaries. This rules out watermarks: files can
cover overlapping event-time ranges, and a watermark would drop on-time rows from whichever file is
read second.
"""
