"""Structured Streaming jobs that keep warehouse tables up to date as feed files arrive.

Corrections can arrive months late, so there are no watermarks and late data is never dropped: each
stream keeps one small row of state per record. Its tables are partitioned, and a micro-batch reads
and compacts only the affected partitions. The final table contents are independent of arrival
order, batch sizes and restarts.
"""
