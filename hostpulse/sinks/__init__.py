"""Sinks: the three alert tables, the keyed archive store and the topic folders.

All of them write through :class:`hostpulse.sinks.batch_table.BatchTable`,
which makes a replayed micro-batch land once.
"""
