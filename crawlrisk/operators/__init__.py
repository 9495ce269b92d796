"""DataFrame transformations and fitted statistics.

Operators are independent of table storage. Each assumes that keys may be heavily skewed, so none processes an
entire group in a single task.
"""
