"""Writers: partitioned text, exact-name publishing and reports."""
