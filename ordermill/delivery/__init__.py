"""DataFrame transformations for the delivery service's reports and persisted tables.

Most take ``items`` and ``deliveries``, the two logs cleaned by :mod:`ordermill.delivery.cleaning`.
``items`` has one row per pizza ordered, so identical rows are separate pizzas. ``deliveries`` has
one row per handover of an order to a courier, and an order can have several.

The two logs are never joined directly. At least one is first aggregated to counts per order, so
when an order has multiple rows on both sides, the cost is the sum of the row counts rather than
their product.
"""
