"""Column-level helpers: event times, identity paths, text safety, digests."""
