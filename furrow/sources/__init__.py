"""Typed scans, raw-export loaders and snapshot writes."""
