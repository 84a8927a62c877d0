"""DataFrame transformations shared by the reports, models and jobs.

``extracts``, ``cleaning``, ``features``, ``totals``, ``deliveries`` and ``revisions`` are specific
to incident data. The other modules are generic, and make joins, windows and rankings robust to
key skew.
"""
