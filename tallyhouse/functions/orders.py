"""Order status predicates. Comparisons are exact, and a null status matches none of them."""

IS_CANCELLED = "order_status = 'Cancelled'"
IS_SALE = "order_status != 'Cancelled'"
IS_FULFILLED = "order_status IN ('Completed', 'Shipped')"
