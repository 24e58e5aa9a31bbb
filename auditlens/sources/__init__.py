"""Reading log files and listings, decoding envelopes, building the event frame."""
