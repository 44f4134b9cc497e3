"""Metadata-driven event decoding, using ABI declarations stored as table rows."""
