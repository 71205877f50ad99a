"""Cart and shopper analytics.

Unless noted otherwise, functions take ``events``: valid, unmasked cart rows from the source, including ``row_id``.
``export`` is the equivalent input for the order export.
"""
