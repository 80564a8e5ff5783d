"""Streaming tables that are updated incrementally as export files arrive.

Exports can arrive a month late, and late data must still be counted, so no job here sets a watermark.
Each stores mergeable partial aggregates and updates only the results affected by a micro-batch,
so the final table matches the batch result regardless of how rows were batched or ordered.
"""
