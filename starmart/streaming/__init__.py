"""Streaming jobs that keep warehouse tables up to date as files arrive.

Postings and revisions can arrive months late and must never be dropped, so no watermark can be used to evict
state. The streaming queries are therefore stateless: all state lives in the warehouse tables, and each
micro-batch is merged into them exactly once.

Lookup tables such as accounts are fixed when a stream starts. Restart the stream to pick up new rows.
"""
