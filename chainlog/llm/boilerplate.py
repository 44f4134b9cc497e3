"""Per-site line deduplication. Lines repeated across many pages of a host, such as navigation, are boilerplate."""

from pyspark.sql import DataFrame

from chainlog.functions.expressions import let
from chainlog.llm.expressions import null_safe_key, unwrap_rows, wrap_rows
from chainlog.operators.groups import derive_columns, salted_lookup, aggregate_by_key
from chainlog.workspace import materialize

MAX_RATIO = 0.02
MIN_PAGES = 4

_LINES = r"split(text, '\n')"
_TRIMMED = r"btrim(line, ' \t\u000B\u000C\r')"
_LINE_HASH = f"nullif(xxhash64({_TRIMMED}), xxhash64(''))"

# Binary search a site's sorted ``boilerplate`` array. A linear scan would be quadratic on duplicates of a long page.
_STRIDES = (
    "transform(sequence(int(log2(count(*))), 0, -1), power -> shiftleft(1, power))"
)
_BINARY_SEARCH_STEP = "(low, stride) -> if(get(boilerplate, low + stride) <= line_hash, low + stride, low)"
_IS_BOILERPLATE = (
    f"get(boilerplate, aggregate(strides, 0, {_BINARY_SEARCH_STEP})) <=> line_hash"
)


def find_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return the 64-bit ``line_hash`` of each boilerplate line per ``site``, with its ``pages`` count and ``ratio``.

    Only hashes are shuffled, after map-side aggregation. Regardless of its page count, a site has at most
    ``1 / max_ratio`` times as many boilerplate lines as its average number of lines per page.
    """
    site_expr = f"{null_safe_key(host)} AS site"
    line_hash_expr = f"explode(array_distinct(transform({_LINES}, line -> {_LINE_HASH}))) AS line_hash"
    lines = docs.selectExpr(site_expr, line_hash_expr).where("line_hash IS NOT NULL")
    repeated_lines = materialize(
        aggregate_by_key(lines, ["site", "line_hash"], pages="count(*)").where(
            f"pages >= {min_pages}"
        )
    )
    page_counts = aggregate_by_key(
        docs.selectExpr(site_expr), ["site"], site_pages="count(*)"
    )
    with_ratio = derive_columns(
        salted_lookup(repeated_lines, page_counts, ["site"], "line_hash"),
        ratio="pages / site_pages",
    )
    return with_ratio.where(f"ratio > {max_ratio}D").drop("site_pages")


def drop_boilerplate(
    docs: DataFrame,
    host: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the site's pages.

    ``host`` is a SQL expression identifying a page's site, such as ``try_parse_url(url, 'HOST')``. A line
    must also appear on at least ``min_pages`` pages, so small sites do not lose all their content. Lines are
    split on line feeds and compared after trimming ASCII whitespace. Blank lines are always kept.

    All rows and columns are preserved. If ``count_as`` is set, that column is added or overwritten with the
    number of lines removed. Every row counts as a page, including duplicates and rows with null or empty text.
    Null and empty texts are left unchanged. Pages with a null host are grouped as one site. Lines at exactly
    ``max_ratio`` are kept, long texts are never truncated, and a page containing only boilerplate becomes
    empty. Empty input returns no rows.
    """
    boilerplate_lines = find_boilerplate_lines(docs, host, max_ratio, min_pages)
    by_site = aggregate_by_key(
        boilerplate_lines,
        ["site"],
        boilerplate="sort_array(collect_list(line_hash))",
        strides=_STRIDES,
    )
    pages = salted_lookup(
        wrap_rows(docs, site=null_safe_key(host)),
        materialize(by_site),
        ["site"],
        "row.doc_id",
        "left",
    )
    pages = derive_columns(derive_columns(pages, text="row.text"), lines=_LINES)
    is_boilerplate = let("line_hash", f"xxhash64({_TRIMMED})", _IS_BOILERPLATE)
    pages = derive_columns(pages, kept=f"filter(lines, line -> NOT {is_boilerplate})")
    count_column = (
        {count_as: "bigint(coalesce(array_size(lines) - array_size(kept), 0))"}
        if count_as
        else {}
    )
    return unwrap_rows(pages, text=r"array_join(kept, '\n')", **count_column)
