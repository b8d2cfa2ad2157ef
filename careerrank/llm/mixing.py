"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimize relative entropy
from a uniform rate of 1, subject to each source's target word count and a cap on the rate. The
solution is ``min(max_copies, exp(tilt * size))`` with one dual variable, the tilt, per source. As a
result, upsampling a source repeats its long documents first, and downsampling drops them first.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, struct

from careerrank.functions.literals import literal, literal_list
from careerrank.llm import corpus
from careerrank.operators.joins import aggregate, broadcast_if_small, lookup
from careerrank.operators.keep import first_per_key
from careerrank.operators.numbering import number_rows
from careerrank.sources.scratch import IterationMaterializer, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    if not weights or min(weights.values()) < 0:
        raise ValueError("Name at least one source, and give none a negative weight.")
    cases = " ".join(
        f"WHEN source <=> {literal(name)} THEN {literal(float(w))}"
        for name, w in weights.items()
    )
    return lambda sources: sources.selectExpr("*", f"CASE {cases} ELSE 0 END AS weight")


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, NULLs last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_expr = f"array({literal_list(map(float, weights))})[int((place - 1) % {len(weights)})] AS weight"
        return number_rows(sources, [asc_nulls_last("source")], "place").selectExpr(
            *sources.columns, weight_expr
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's word count (``size``), sampling ``rate``, integer ``copies`` and sampled words (``taken``).

    The mix contains ``share`` times the corpus word count. Each source is within half a document of its
    ``target``, and the plan is deterministic for the same rows and ``seed``. NULL is treated as its own
    source. Text with no words, including NULL, gets zero copies. Duplicates on id, text and source are
    rounded individually, so their copy counts may differ by one.
    """
    sizes = materialize(_count_words(docs))
    planned = _with_copies(
        sizes,
        balance_sources(sizes, weighting, share, max_copies, seed),
        max_copies,
        seed,
    )
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving all columns and the original id.

    Copy counts depend only on the row and a few per-source values, so the text is never joined to a plan.
    Full rows are materialized only for duplicate groups that are partially rounded up, without a shuffle.
    """
    sources = balance_sources(
        materialize(_count_words(docs)), weighting, share, max_copies, seed
    )
    sized_docs = _count_words(docs, struct(docs["*"]).alias("row"))
    planned = _with_copies(
        sized_docs, sources, max_copies, seed, tiebreak="xxhash64(to_json(row))"
    )
    return planned.selectExpr("inline(array_repeat(row, int(copies)))")


def balance_sources(
    sizes: DataFrame, weighting: Weighting, share: float, max_copies: int, seed: int
) -> DataFrame:
    """Return one row per source with its target word count, tilt and rounding cutoff."""
    histogram = materialize(aggregate(sizes, ["source", "size"], docs="count(*)"))
    sources = weighting(
        aggregate(
            histogram,
            ["source"],
            source_size="sum(size * docs)",
            source_docs="sum(docs)",
        )
    )
    sources = solve_tilts(
        histogram, with_targets(materialize(sources), share, max_copies), max_copies
    )
    return materialize(
        lookup(
            sources,
            _rounding_cutoffs(_with_rates(sizes, sources, max_copies, seed)),
            ["source"],
        )
    )


def with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by ``weight``, redistributing the excess from sources capped at ``max_copies``."""
    capacity_expr = f"{max_copies:d} * source_size"
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = f"weight * {literal(words_per_weight)} >= {capacity_expr}"
        total, n_capped, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, {capacity_expr}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.selectExpr(
                "*",
                f"least(weight * {literal(words_per_weight)}, {capacity_expr}) AS target",
            )
        words_per_weight = max(
            words_per_weight, (share * total - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def solve_tilts(histogram: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's ``tilt``, solving the dual problem with Newton's method.

    The gradient is the expected word count minus the target. Sources are disjoint, so the Hessian is
    diagonal and one aggregation over the size ``histogram`` updates all of them. A step that would
    leave the bracketing interval falls back to bisection.
    """
    materializer = IterationMaterializer()
    state = sources.selectExpr(
        "*",
        f"double(CASE WHEN target = 0 THEN '-inf' WHEN target >= {max_copies:d} * source_size THEN 'inf' ELSE '0' END)"
        " AS tilt",
        "least(ln(try_divide(target, source_size)), 0) - 1 AS low",
        f"{literal(math.log(max_copies) + 1)} AS high",
    )
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = aggregate(
            lookup(histogram, state, ["source"], "inner").selectExpr(
                "*", f"{_sampling_rate(max_copies)} AS rate"
            ),
            [*sources.columns, "tilt", "low", "high"],
            # Decimal sums are order-independent, which keeps the iterations deterministic across runs.
            words="double(sum(CAST(rate * size * docs AS decimal(38, 12))))",
            curvature=f"double(sum(CAST(IF(tilt * size <= ln({max_copies:d}), rate, 0) * size * size * docs"
            " AS decimal(38, 12))))",
        )
        updates = derivatives.selectExpr(
            *sources.columns,
            "tilt",
            f"abs(words - target) <= {TOLERANCE} * greatest(target, 1) AS solved",
            "tilt - try_divide(words - target, curvature) AS proposal",
            "IF(words < target, tilt, low) AS low",
            "IF(words > target, tilt, high) AS high",
        )
        tilt_expr = "IF(solved, tilt, IF(proposal > low AND proposal < high, proposal, (low + high) / 2))"
        state = materializer.store(
            updates.selectExpr(
                *sources.columns, f"{tilt_expr} AS tilt", "low", "high", "solved"
            )
        )
        if state.where("NOT solved").isEmpty():
            return state.select(*sources.columns, "tilt")
    raise ArithmeticError(f"The rates did not settle in {MAX_NEWTON_STEPS} steps.")


def _sampling_rate(max_copies: int) -> str:
    return f"IF(size = 0, 0, least(exp(tilt * size), {max_copies:d}))"


def _count_words(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    keyed_docs = corpus.keyed_texts(docs, col("source").cast("string"), *extra_columns)
    return keyed_docs.selectExpr(
        "* EXCEPT (text)", f"bigint(regexp_count(text, {literal(WORD)})) AS size"
    )


def _with_rates(
    sizes: DataFrame, sources: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add each row's sampling ``rate``, round-up ``priority`` and priority bucket (``band``).

    Priorities follow Pareto sampling (Rosen, 1997), so the probability of rounding up approximates the
    fractional part of the rate. Each source has ``sqrt(source_docs)`` buckets.
    """
    uniform_expr = f"(shiftrightunsigned(xxhash64(row_hash, {seed:d}), 12) + 0.5D) / {literal(2.0**52)}"
    return (
        lookup(sizes, broadcast_if_small(sources), ["source"])
        .selectExpr(
            "*", f"{_sampling_rate(max_copies)} AS rate", f"{uniform_expr} AS draw"
        )
        .selectExpr("*", "floor(rate) AS whole", "rate - floor(rate) AS fraction")
        .selectExpr(
            "*",
            "draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw)) AS priority",
        )
        .selectExpr(
            "*", "IF(fraction > 0, floor(priority * sqrt(source_docs)), NULL) AS band"
        )
    )


def _rounding_cutoffs(rates: DataFrame) -> DataFrame:
    """Find the priority cutoff for rounding up that brings each source closest to its target.

    To avoid a full sort, word counts are summed per bucket and only the bucket containing the target is sorted.
    Duplicate rows share a priority. If the cutoff splits such a tie, ``split_rows`` is the number to round up.
    """
    buckets = aggregate(
        rates,
        ["source", "target", "band"],
        given="sum(whole * size)",
        offered="sum(size)",
    ).selectExpr(
        "source",
        "band",
        "target - sum(given) OVER (PARTITION BY source)"
        " - (sum(offered) OVER (PARTITION BY source ORDER BY band NULLS LAST) - offered) AS room",
    )
    eligible_buckets = buckets.where("band IS NOT NULL AND room > 0")
    cutoff_buckets = materialize(
        first_per_key(eligible_buckets, ["source"], [desc("band")])
    )
    candidates = lookup(
        rates, broadcast_if_small(cutoff_buckets), ["source", "band"], "inner"
    )
    prefix_sum_expr = "sum(size * docs) OVER (PARTITION BY source ORDER BY priority, size) - size * docs"
    groups = aggregate(
        candidates, ["source", "band", "room", "priority", "size"], docs="count(*)"
    ).selectExpr("*", f"ceil((room - ({prefix_sum_expr})) / size - 0.5D) AS fitting")
    cutoff_expr = "struct(priority AS last_priority, size AS last_size, IF(fitting < docs, fitting, NULL) AS split_rows)"
    cutoffs = aggregate(
        groups,
        ["source"],
        last_band="max(band)",
        step=f"max({cutoff_expr}) FILTER (WHERE fitting > 0)",
    )
    return cutoffs.select("source", "last_band", "step.*")


def _with_copies(
    sizes: DataFrame,
    sources: DataFrame,
    max_copies: int,
    seed: int,
    tiebreak: str = "0",
) -> DataFrame:
    """Add ``copies``. ``tiebreak`` deterministically orders duplicate rows that differ in other columns."""
    within_cutoff = (
        "priority < last_priority OR priority = last_priority AND size <= last_size"
    )
    is_rounded_up = f"band < last_band OR band = last_band AND ({within_cutoff})"
    rates = _with_rates(sizes, sources, max_copies, seed)
    planned = rates.selectExpr("*", f"whole + IF({is_rounded_up}, 1, 0) AS copies")
    if sources.where("split_rows IS NOT NULL").isEmpty():
        return planned
    is_split = (
        "split_rows IS NOT NULL AND priority = last_priority AND size = last_size"
    )
    return planned.where(f"NOT ({is_split})").unionByName(
        _round_tied_rows(rates.where(is_split), tiebreak)
    )


def _round_tied_rows(tied_rows: DataFrame, tiebreak: str) -> DataFrame:
    """Round up the first ``split_rows`` rows of each source, using a distributed sort of only their sort keys."""
    sort_key_expr = f"struct(row_hash, {tiebreak} AS tiebreak, monotonically_increasing_id() AS serial) AS ticket"
    keyed_rows = materialize(tied_rows.selectExpr("*", sort_key_expr))
    numbered = number_rows(
        keyed_rows.select("source", "split_rows", "ticket"),
        ["ticket"],
        "place",
        within=["source"],
    )
    cutoffs = materialize(
        numbered.where("place = split_rows").selectExpr(
            "source", "ticket AS last_ticket"
        )
    )
    return lookup(keyed_rows, broadcast_if_small(cutoffs), ["source"]).selectExpr(
        "* EXCEPT (ticket, last_ticket)",
        "whole + IF(ticket <= last_ticket, 1, 0) AS copies",
    )
