"""Structured Streaming jobs over the topic and the feeds. All resume from a checkpoint without double counting."""
