"""Weighted source mixing with a cap on the number of epochs per source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from chainlog.llm.expressions import null_safe_key, unwrap_rows, word_count, wrap_rows
from chainlog.operators.groups import derive_columns, salted_lookup, aggregate_by_key
from chainlog.operators.ordered import number_rows, with_running_aggregates, running_sum
from chainlog.workspace import materialize, materialize_measured

_KEY = ["source_key"]


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``. Sources sort by code point, nulls last."""
    sources = docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    weight_index = expr(f"CAST((place - 1) % {len(weights)} AS INT)")
    weight_col = lit([float(weight) for weight in weights])[weight_index].alias(
        "weight"
    )
    return number_rows(sources, ["unnamed", "source"], "place").select(
        "source", weight_col
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale_factor: float = 1.0,
    max_epochs: int = 2,
    size: str = word_count("text"),
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row go into a mix of ``scale_factor`` times the corpus size.

    ``water_fill`` allocates each ``source`` a ``target`` based on its ``weight`` in ``weights``. Missing sources
    have weight 0, and duplicate entries are summed. Every document is included once per full epoch of the target.
    For the fractional epoch, documents are sampled in seeded order while they fit, then the one that best
    closes the gap is added. Each source is thus within half a document of its target, and for a given seed the
    sample depends only on ids and sizes. ``size`` is a SQL expression that defaults to the full text's word count.

    Returns every row with ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (``copies * size``),
    overwriting any columns with those names. A null text or size counts as 0, and a null source is
    treated as a regular source. Rows with the same source, id and size are sampled together as one
    document. Empty input produces empty output.
    """
    wrapped = _with_copies(docs, weights, scale_factor, max_epochs, size, seed)
    added_cols = {name: name for name in ("size", "source_size", "target", "copies")}
    return unwrap_rows(wrapped, **added_cols, taken="copies * size")


def build_mixed_corpus(
    docs: DataFrame,
    weights: DataFrame,
    scale_factor: float = 1.0,
    max_epochs: int = 2,
    size: str = word_count("text"),
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by the number of copies that ``mix_sources`` assigns it."""
    wrapped = _with_copies(docs, weights, scale_factor, max_epochs, size, seed)
    return unwrap_rows(wrapped.selectExpr("row", "explode(array_repeat(true, copies))"))


def water_fill(sources: DataFrame, scale_factor: float, max_epochs: int) -> DataFrame:
    """Split ``scale_factor * sum(source_size)`` by ``weight`` into a ``target`` per source, up to ``max_epochs`` epochs.

    Repeatedly capping sources and redistributing the excess converges to a water level: the size per unit of
    weight given to every uncapped source. Sources saturate in order of ``cap / weight``, and each one
    raises the level. The final level is therefore the maximum over all prefixes of that order, which a single
    scan finds for any number of sources. If the budget exceeds the sum of the caps, every source gets its cap.
    """
    capped = derive_columns(
        sources, cap=f"if(weight > 0, source_size * {max_epochs}, 0)"
    )
    capped, totals = materialize_measured(
        capped, size="coalesce(sum(source_size), 0)", caps="coalesce(sum(cap), 0)"
    )
    excess = scale_factor * totals["size"] - totals["caps"]
    with_sort_key = derive_columns(capped.where("weight > 0"), order="-cap / weight")
    running_totals = with_running_aggregates(
        with_sort_key,
        [],
        ["order", *_KEY],
        caps=running_sum("cap"),
        weights=running_sum("weight"),
    )
    water_level = running_totals.agg(
        F.max((col("caps") + excess) / col("weights"))
    ).first()[0]
    return capped.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * (water_level or 0.0))
    )


def _with_copies(
    docs: DataFrame,
    weights: DataFrame,
    scale_factor: float,
    max_epochs: int,
    size: str,
    seed: int,
) -> DataFrame:
    """Return wrapped rows with a ``copies`` column. Texts are joined to a per-source plan and never sorted."""
    if scale_factor < 0 or max_epochs < 1:
        raise ValueError(
            "the volume must not be negative, and at least one epoch must be allowed"
        )
    wrapped = wrap_rows(
        docs,
        source_key=null_safe_key("source"),
        size=f"CAST(coalesce({size}, 0) AS BIGINT)",
    )
    hashed_docs = derive_columns(wrapped, draw=f"xxhash64({seed}, row.doc_id, size)")
    sampling_units = materialize(
        aggregate_by_key(hashed_docs, [*_KEY, "draw"], size="sum(size)")
    )
    source_weights = aggregate_by_key(
        derive_columns(weights, source_key=null_safe_key("source")),
        _KEY,
        weight="CAST(sum(weight) AS DOUBLE)",
    )
    sources = aggregate_by_key(sampling_units, _KEY, source_size="sum(size)").join(
        source_weights, _KEY, "left"
    )
    targets = water_fill(
        derive_columns(sources, weight="greatest(weight, 0)"), scale_factor, max_epochs
    )
    targets = derive_columns(
        targets, epochs="CAST(coalesce(try_divide(target, source_size), 0) AS INT)"
    )
    remainders = targets.selectExpr(
        *_KEY, "target - epochs * source_size AS rest"
    ).where("rest > 0")
    sampling_plan = materialize(
        targets.join(
            _compute_fractional_epoch_cutoffs(sampling_units, remainders), _KEY, "left"
        )
    )
    copies_expr = "epochs + if(draw <= last_draw OR draw = closing_draw, 1, 0)"
    return derive_columns(
        salted_lookup(hashed_docs, sampling_plan, _KEY, "draw"), copies=copies_expr
    )


def _compute_fractional_epoch_cutoffs(
    sampling_units: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find each source's hash cutoff ``last_draw`` within its ``rest`` budget, and any ``closing_draw`` that narrows the gap."""
    running_totals = with_running_aggregates(
        salted_lookup(sampling_units, remainders, _KEY, "draw"),
        _KEY,
        ["draw"],
        filled=running_sum("size"),
    )
    cutoffs = aggregate_by_key(
        running_totals,
        _KEY,
        last_draw="max(draw) FILTER (WHERE filled <= rest)",
        gap="min(if(filled <= rest, rest - filled, rest))",
    )
    cutoffs = materialize(cutoffs)
    candidates = salted_lookup(sampling_units, cutoffs, _KEY, "draw").where(
        "(draw <= last_draw) IS NOT TRUE AND size < 2 * gap"
    )
    best_fit = aggregate_by_key(
        candidates, _KEY, closing_draw="min(struct(abs(size - gap), draw)).draw"
    )
    return cutoffs.join(best_fit, _KEY, "left").drop("gap")
