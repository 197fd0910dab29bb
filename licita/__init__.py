"""licita: Spark jobs for public-procurement notices kept as JSON.

The library turns landed search responses into a raw document collection and a
flat refined collection, answers finds over both, and maintains them with keyed
updates, deletes, upserts and idempotent appends. Every job is a DataFrame plan;
paths, keys and parameters are arguments.
"""

__version__ = "0.1.0"
