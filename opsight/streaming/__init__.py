"""Structured Streaming forms of the jobs.

Each ``start_*`` function starts a query over a stream of input rows and writes
to a sink whose final contents do not depend on how the input was split into
micro-batches; each ``stream_*`` function runs such a query over a data folder
with ``availableNow`` and returns the sink's current view.
"""
