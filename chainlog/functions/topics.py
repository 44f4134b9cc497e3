"""Helpers for log topics, which are an array on the wire and a comma-separated string in the events table."""


def signature(topic_array: str) -> str:
    """Return the event signature (the first topic), or null if there is none."""
    return f"get({topic_array}, 0)"


def join(topic_array: str) -> str:
    """Join the non-null topics with commas for storage. Return an empty string if there are none."""
    return f"concat_ws(',', {topic_array})"


def split(topics: str) -> str:
    """Split stored topics into an array. An empty string yields an empty array, and null yields null."""
    return f"if({topics} = '', array(), split({topics}, ','))"


def topic_at(topics: str, position: int | str) -> str:
    """Return the stored topic at a 1-based position, or an empty string if out of range."""
    return f"split_part({topics}, ',', {position})"


def count(topics: str) -> str:
    """Count the stored topics, returning 0 for null."""
    return f"coalesce(array_size({split(topics)}), 0)"
