"""Live tables maintained by Structured Streaming.

Rides can arrive days late and must still count toward their event-time hour, so no watermark evicts state.
State is therefore limited to one small row per key, stored in RocksDB and checkpointed in the warehouse.
"""
