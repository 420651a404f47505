"""Reports on orders, refunds and their change history."""
