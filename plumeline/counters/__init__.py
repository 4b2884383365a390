"""Replicated grow-only counters (G-Counters) that tolerate duplicate and out-of-order reports."""
