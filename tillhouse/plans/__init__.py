"""Business logic as DataFrame transformations that never read the system clock."""
