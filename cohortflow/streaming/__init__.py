"""Streaming jobs that update warehouse tables as files land.

Vendor data can arrive weeks late and no late row may be dropped, so there are no watermarks. Streams whose
micro-batches span only a few days are stateless and look up history in a date-partitioned table. The others
keep small per-key state off-heap in RocksDB. Every sink is idempotent, so a stream resumes from its
checkpoint without data loss or double counting.

Like the batch loads, streams close old, fully processed delivery folders and stop listing them.
"""
