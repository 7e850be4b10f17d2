"""Restaurant and loyalty scheme reports, implemented as DataFrame transformations.

The inputs are ``purchases``, ``menu`` and ``members``. Each purchase row is one item sold, so
identical rows are separate sales, not duplicates. Customer ids and names are matched exactly.

Purchases can be heavily skewed, as one shared card may account for a large share of them. They are
therefore aggregated by day or product before any window function is applied, which bounds each
customer's row count by the number of days or menu items.
"""
