"""Operators over the event frame and over file listings."""
