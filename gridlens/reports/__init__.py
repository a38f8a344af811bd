"""Published reports, their headline metrics and the coverage summary."""
