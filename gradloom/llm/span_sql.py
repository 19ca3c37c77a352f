"""SQL expression builders for text spans. Expressions are evaluated per row, so they need no shuffle.

Spans are zero-based, end-exclusive code point ranges. Each helper uses its own lambda variables, so calls can be nested.
"""


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. Inlining ``value`` in a lambda would re-evaluate it for each element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def cumulative_sql(values: str, combine: str) -> str:
    """Build a prefix scan over an int array. ``combine`` is SQL over the accumulator ``sofar`` (initially 0) and ``term``.

    Appending to an array at each step would be O(n^2). Pre-aggregating sqrt(n) blocks reduces this to O(n sqrt(n)).
    """

    def aggregate_sql(terms: str) -> str:
        return f"aggregate({terms}, 0, (sofar, term) -> {combine})"

    block_totals = f"transform(sequence(0, int(size(terms) / width)), nth -> {aggregate_sql('slice(terms, nth * width + 1, width)')})"
    prefix_terms = "concat(slice(blocks, 1, int(nth / width)), slice(terms, nth - nth % width + 1, nth % width + 1))"
    prefix_scan = let(
        "blocks",
        block_totals,
        f"transform(terms, (own, nth) -> {aggregate_sql(prefix_terms)})",
    )
    return let("terms", values, let("width", "int(sqrt(size(terms))) + 1", prefix_scan))


def matches(text: str, pattern: str, context_chars: int) -> str:
    """Find leftmost non-overlapping matches, as structs of ``start``, ``end``, ``value``, ``before`` and ``after``.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    ``before`` and ``after`` hold at most ``context_chars`` characters and stop at the adjacent matches.
    """
    ends = cumulative_sql(
        "transform(found, (hit, k) -> length(gaps[k]) + length(hit))", "sofar + term"
    )
    span = (
        "struct(ends[k] - length(hit) AS start, ends[k] AS end, hit AS value,"
        f" right(gaps[k], {context_chars}) AS before, left(gaps[k + 1], {context_chars}) AS after)"
    )
    spans = let(
        "gaps",
        f"split({text}, r'{pattern}')",
        let("ends", ends, f"transform(found, (hit, k) -> {span})"),
    )
    return let(
        "found",
        f"regexp_extract_all({text}, r'{pattern}', 0)",
        f"IF(size(found) > 0, {spans}, array())",
    )


def group_overlapping_spans(spans: str) -> str:
    """Group transitively overlapping spans into an array of arrays. The first field of a span must be ``start``."""
    running_max_end = cumulative_sql("ordered.end", "greatest(sofar, term)")
    is_boundary = "CASE WHEN k IN (0, size(ordered)) THEN true ELSE ordered[k].start >= reach[k - 1] END"
    group_slices = "transform(slice(edges, 2, size(edges)), (edge, k) -> slice(ordered, edges[k] + 1, edge - edges[k]))"
    groups = let(
        "edges", f"filter(sequence(0, size(ordered)), k -> {is_boundary})", group_slices
    )
    return let("ordered", f"sort_array({spans})", let("reach", running_max_end, groups))


def redact_spans(text: str, spans: str) -> str:
    """Replace each group of overlapping spans in ``text`` with the ``kind`` of its first span, e.g. ``[EMAIL]``."""
    merged_span = "struct(members[0].start AS start, array_max(members.end) AS end, members[0].kind AS kind)"
    prev_end = "coalesce(get(covers, k - 1).end, 0)"
    segment = f"array_join(slice(letters, {prev_end} + 1, cover.start - {prev_end}), '') || '[' || upper(cover.kind) || ']'"
    suffix = f"substring({text}, array_max(covers.end) + 1)"
    segments = let(
        "letters", f"split({text}, '')", f"transform(covers, (cover, k) -> {segment})"
    )
    joined = f"array_join({segments}, '') || {suffix}"
    redacted = let(
        "covers",
        f"transform({group_overlapping_spans(spans)}, members -> {merged_span})",
        joined,
    )
    return f"IF(size({spans}) > 0, {redacted}, {text})"
