"""Case-insensitive log filters with the semantics of a node's log subscription."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exists, expr, lit, lower, split

from chainlog.functions import topics
from chainlog.operators.groups import derive_columns, lookup
from chainlog.protocol import MAX_TOPICS

Alternatives = str | Sequence[str | None] | None


@dataclass(frozen=True)
class LogFilter:
    """Filter for logs from any of the ``addresses`` whose topics match ``topics`` by position.

    Each position is one topic, a list of alternatives, or a wildcard: ``None``, an empty list, or a list
    containing ``None``. A wildcard still requires the log to have a topic at that position. Empty
    ``addresses`` match any contract, and empty ``topics`` match any topics.
    """

    addresses: Alternatives = None
    topics: Sequence[Alternatives] | None = None

    def condition(
        self, address: str = "contract_address", topic_array: str = "topic_array"
    ) -> Column:
        """Build the filter predicate over the ``address`` and ``topic_array`` SQL expressions."""
        predicate = lit(True)
        if self.addresses:
            predicate &= expr(f"lower({address})").isin(
                _normalize_alternatives(self.addresses)
            )
        if self.topics:
            predicate &= expr(f"array_size({topic_array}) >= {len(self.topics)}")
        for index, alternatives in enumerate(self.topics or ()):
            if alternatives and None not in _normalize_alternatives(alternatives):
                predicate &= expr(f"lower(get({topic_array}, {index}))").isin(
                    _normalize_alternatives(alternatives)
                )
        return predicate

    def screen(self, json_text: str) -> Column:
        """Build a cheap prefilter on unparsed JSON that never rejects a payload containing a matching log.

        Unless the JSON contains escapes, a matching log's address appears verbatim as a quoted string.
        """
        addresses = _normalize_alternatives(self.addresses or ())
        if not addresses or not all(
            address and address.startswith("0x") for address in addresses
        ):
            return lit(True)
        text = expr(json_text)
        return text.contains("\\") | exists(
            split(lower(text), '"'), lambda part: part.isin(addresses)
        )


def _normalize_alternatives(alternatives: Alternatives) -> list[str | None]:
    values = [alternatives] if isinstance(alternatives, str) else alternatives
    return [value and value.lower() for value in values]


def filter_by_contracts(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Keep events whose ``contract_address`` is in ``contracts``, or all events if ``contracts`` is empty."""
    if contracts.isEmpty():
        return events
    join_key = "lower(contract_address) AS _emitter"
    matched = lookup(
        events.selectExpr("*", join_key),
        contracts.selectExpr(join_key).distinct(),
        ["_emitter"],
        "left_semi",
    )
    return matched.select(*events.columns)


def route_events(events: DataFrame, filters: DataFrame) -> DataFrame:
    """Join stored events to every matching row of a filter table in a single pass.

    Filters are indexed by one of their conditions, and each event probes only the few index keys it
    could match. The cost therefore scales with the number of matches rather than events times filters.
    """
    logs = events.selectExpr(
        "id",
        "block_number",
        "lower(contract_address) AS emitter",
        f"coalesce({topics.split('lower(topics)')}, array()) AS topic_array",
    )
    probes = logs.selectExpr(
        "id",
        "block_number",
        "topic_array",
        f"""inline(concat(
            array(struct(-1 AS place, '' AS term), struct(0 AS place, emitter AS term)),
            transform(slice(topic_array, 1, {MAX_TOPICS}), (topic, i) -> struct(i + 1 AS place, topic AS term))))""",
    )
    topics_match = """array_size(topic_array) >= array_size(positions) AND forall(
        zip_with(positions, topic_array, (allowed, topic) -> allowed IS NULL OR array_contains(allowed, topic)),
        matched -> matched)"""
    candidates = lookup(probes, _build_filter_index(filters), ["place", "term"])
    return candidates.where(topics_match).select("filter_id", "id", "block_number")


def _build_filter_index(filters: DataFrame) -> DataFrame:
    """Index each filter by its addresses (``place`` 0), else its last non-wildcard topic (1 and up), else a catch-all (-1)."""
    normalized = filters.selectExpr(
        "filter_id",
        "if(array_size(addresses) > 0, transform(addresses, address -> lower(address)), NULL) AS emitters",
        """transform(coalesce(topics, array()), allowed -> if(
            array_size(allowed) > 0 AND forall(allowed, topic -> topic IS NOT NULL),
            transform(allowed, topic -> lower(topic)), NULL)) AS positions""",
    )
    fixed_positions = f"transform(slice(positions, 1, {MAX_TOPICS}), (allowed, i) -> if(allowed IS NULL, NULL, i + 1))"
    indexed = derive_columns(
        normalized,
        place=f"if(emitters IS NOT NULL, 0, coalesce(array_max({fixed_positions}), -1))",
    )
    terms = "CASE place WHEN -1 THEN array('') WHEN 0 THEN emitters ELSE get(positions, place - 1) END"
    return indexed.selectExpr(
        "filter_id", "positions", "place", f"explode(array_distinct({terms})) AS term"
    )
