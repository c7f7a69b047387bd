"""Readers of intake folders, catalogue snapshots and manifests."""
