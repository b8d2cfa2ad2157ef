"""Detect benchmark items in a corpus, even when their numbers, names or units have been substituted.

Items and documents are normalized to templates: lowercase words, with a typed placeholder (slot) for every
number, name and unit. Sliding windows over the templates are joined by hash. Hits that align an item at the
same document offset form a passage, which is then checked slot by slot. Passages offset from each other
by a few inserted or deleted words are also checked as one.

A name of two or three words, or a number like "twenty-five", is a single template token, so that it can
substitute for a shorter one. Each of its words still counts as evidence. Pronouns change along with
names, so they are all normalized to the same token.

Boilerplate shared by many items, such as an instruction, is not evidence for any of them. Its windows are
looked up once, and matched to an item only where one of that item's distinctive windows (anchors) occurs nearby.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from careerrank.functions.literals import literal, literal_list
from careerrank.functions.text import replace_pattern
from careerrank.llm import corpus
from careerrank.operators.joins import aggregate, lookup, union_all
from careerrank.sources.scratch import materialize

# Units of length, mass, volume, time, money and proportion. Matched after a number or "per", including plurals.
UNITS = """
    mm cm m km meter metre centimeter centimetre kilometer kilometre inch foot feet ft yard mile acre mph
    mg g kg gram kilogram ounce oz pound lb ton tonne
    ml l liter litre milliliter millilitre cup pint quart gallon
    second sec minute min hour hr day week month year
    cent dollar euro yen rupee peso usd eur
    percent degree
""".split()

# Words that are capitalized because they start a sentence, not because they are names.
SENTENCE_OPENERS = """
    After All An And As At Before But By Calculate Each Every Find For From Given He Her His How If In Is It
    On She So Suppose That The Their Then There These They This To We What When Where Which Who Why With You
""".split()

# English number words below one hundred, and the gendered pronouns that change with a name.
ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
PRONOUNS = "he him his himself she her hers herself".split()


def _any_of(words: list[str]) -> str:
    """Build a case-insensitive regex for any of ``words``. A lookahead on the first letters rejects most text early."""
    prefix = "".join(f"[{''.join(sorted(set(letters)))}]" for letters in zip(*words))
    return f"(?i:(?={prefix})(?:{'|'.join(words)}))"


# Kana and ideographs, which are written without spaces and count as one word each.
_UNSPACED = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]"

_NAME_START = (
    rf"(?=\p{{Lu}}\p{{M}}*+\p{{Ll}})(?!(?:{'|'.join(SENTENCE_OPENERS)})(?!{_LETTER}))"
)
# A run of more than three capitalized words is treated as a title and stays as separate tokens.
_FULL_NAME = (
    rf"(?=\p{{Lu}}{_LETTER}++\s++\p{{Lu}})(?<!{_NAME_START}{_LETTER}{{2,30}}\s)"
    rf"{_NAME_START}{_LETTER}++(?:\s++{_NAME_START}{_LETTER}++){{1,2}}+(?!\s++{_NAME_START})"
)
_COMPOUND_NUMBER = rf"{_any_of(TENS)}[-\s]++{_any_of(ONES)}(?!{_LETTER})"
WORD = rf"{_FULL_NAME}|{_COMPOUND_NUMBER}|(?:[a-z]++|{_LETTER})++|\p{{N}}++(?:[.,:/]\p{{N}}++)*+|[{_UNSPACED}]"

WINDOWS_PER_PASS = 4_000_000

_MATCH_KEY = (*corpus.KEY, "item")


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a passage as a leak.

    A passage is *copied* if it shares ``evidence_words`` consecutive words with an item, or all of a
    shorter item. It is *re-parameterized* if its slots are substituted consistently, and it either matches
    the item in that many words or covers ``coverage`` of the item and matches half of the covered words.
    Adjacent segments whose offsets differ by up to ``drift`` words are also evaluated together.

    These counts exclude the words of any window shared by at least ``common_from`` distinct templates. An item
    with no other words must be copied in full. An item of fewer than ``window`` words is *short*: it is
    matched in full without substitutions, and is a leak if it has at least ``short_leak_words`` words.
    """

    window: int = 8
    evidence_words: int = 13
    coverage: float = 0.8
    drift: int = 8
    common_from: int = 10
    short_leak_words: int = 5
    units: tuple[str, ...] = tuple(UNITS)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, its number of ``leaks`` and the number of words they cover.

    Matches of short items are counted separately as ``short_hits``, even if they are too short to be leaks.
    Case, whitespace and punctuation are ignored. NULL and empty texts never match, on either side.
    Duplicate documents each get an output row, and duplicate items count once.
    """
    passages = find_passages(docs, benchmark, rules).where("leaked OR short")
    leak_stats = aggregate(
        passages.selectExpr(
            *corpus.KEY,
            "leaked",
            "short",
            "changed_slots",
            "posexplode(positions) AS (step, word)",
        ),
        corpus.KEY,
        contaminated="any(leaked)",
        leaks="count_if(step = 0 AND NOT short)",
        covered_words="count(DISTINCT IF(leaked, word, NULL))",
        changed_slots="sum(IF(step = 0, changed_slots, 0))",
        short_hits="count_if(step = 0 AND short)",
    )
    flagged = lookup(
        corpus.keyed_texts(docs).select(*corpus.KEY), leak_stats, corpus.KEY
    ).drop("row_hash")
    return flagged.fillna(False).fillna(0, flagged.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows in which ``find_passages`` finds no leak, keeping all columns."""
    return corpus.exclude_by_key(
        docs, find_passages(docs, benchmark, rules).where("leaked")
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """Find every passage that shares template windows with an item, and flag whether the item ``leaked`` there.

    ``benchmark`` has ``item_id`` and ``text``; items with identical text are reported under the smallest id.
    ``first_word``, ``last_word`` and ``positions`` are zero-based token indices into the document's template.

    The corpus is never shuffled. The benchmark's windows are counted and then broadcast in batches of
    about ``windows_per_pass``; a larger benchmark takes multiple sequential passes over the corpus.
    """
    items = materialize(_prepare_items(benchmark, rules))
    is_short = f"item_words < {rules.window:d}"
    index = _build_window_index(items.where(f"NOT {is_short}"), rules)
    short_items = items.where(is_short)
    query_windows = materialize(_lookup_windows(index, short_items, rules))
    counts = dict(query_windows.groupBy("width").count().collect())
    num_passes = max(math.ceil(sum(counts.values()) / windows_per_pass), 1)
    batches = (
        query_windows.where(f"pmod(xxhash64(*), {num_passes}) = {batch_id}")
        for batch_id in range(num_passes)
    )
    hits = union_all(
        materialize(_window_hits(docs, batch, sorted({rules.window, *counts}), rules))
        for batch in batches
    )
    window_hits = (
        hits.where("item IS NULL")
        .select(*corpus.KEY, "position", "window_hash", "words")
        .distinct()
    )
    passages = _chain_segments(
        _match_segments(hits.where("item IS NOT NULL"), window_hits, index), rules.drift
    )
    checked = _check_slots(
        lookup(
            passages, _with_distinctive_words(items, index, rules), ["item"], "inner"
        ),
        rules,
    )
    return _drop_nested_passages(checked).unionByName(
        _match_short_items(window_hits, short_items, rules)
    )


def with_template(df: DataFrame, units: Sequence[str] = UNITS) -> DataFrame:
    """Replace ``text`` with its tokenized ``words`` and a ``template`` with one entry per token."""
    unit_pattern = f"(?i:(?:{'|'.join(map(re.escape, units))})(?:e?s)?)(?![^;])"
    # (pattern, replacement) pairs, applied in order to a string of semicolon-prefixed tokens.
    placeholders = (
        (
            rf";(?:\p{{N}}[^;]*+|{_any_of(ONES + TEENS + TENS)}|{_COMPOUND_NUMBER})(?![^;])",
            ";<number>",
        ),
        (f"<number>;{unit_pattern}", "<number>;<unit>"),
        (f";per;{unit_pattern}", ";per;<unit>"),
        (f";{_any_of(PRONOUNS)}(?![^;])", ";they"),
        (f";{_NAME_START}[^;]++", ";<name>"),
    )
    joined = "concat(';', array_join(words, ';'))"
    for pattern, placeholder in placeholders:
        joined = replace_pattern(joined, pattern, placeholder)
    tokenized = df.selectExpr(
        "* EXCEPT (text)", f"regexp_extract_all(text, {literal(WORD)}, 0) AS words"
    )
    return tokenized.selectExpr(
        "*", f"split(trim(LEADING ';' FROM lower({joined})), ';') AS template"
    )


def _lookup_windows(
    index: DataFrame, short_items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Build the lookup table: one row per distinct window with a NULL item, plus one per anchor with its item."""
    short_windows = _hash_windows(short_items, range(1, rules.window + 1)).where(
        "width = size(words)"
    )
    distinct = union_all(
        windows.select("window_hash", "width") for windows in (index, short_windows)
    ).distinct()
    anchors = index.where("anchor").select(
        "window_hash", "width", "item", "item_position", "entries"
    )
    return anchors.unionByName(distinct, allowMissingColumns=True)


def _window_hits(
    docs: DataFrame, query_windows: DataFrame, widths: Sequence[int], rules: LeakRules
) -> DataFrame:
    """Scan the corpus once. Return each hit's ``words`` or, for anchors, a hash of the ``span`` the item would cover."""
    start = "greatest(position - item_position, 0)"
    span = f"slice(words, {start} + 1, position - item_position + entries - {start})"
    windows = _hash_windows(
        with_template(corpus.keyed_texts(docs), rules.units), widths
    )
    return windows.join(
        broadcast(query_windows.drop("width")), "window_hash"
    ).selectExpr(
        *(
            *_MATCH_KEY,
            "position",
            "window_hash",
            "entries",
            "position - item_position AS shift",
        ),
        "IF(item IS NULL, slice(words, position + 1, width), NULL) AS words",
        f"IF(item IS NULL, NULL, xxhash64(least(position - item_position, 0), {span})) AS span",
    )


def _match_segments(
    anchor_hits: DataFrame, window_hits: DataFrame, index: DataFrame
) -> DataFrame:
    """Collect the words a document shares with an item at each alignment given by an anchor.

    In repetitive text an item aligns at every offset, so overlapping alignments with identical words are deduplicated.
    """
    bucketed = anchor_hits.selectExpr("*", "floor(shift / entries) AS stretch")
    alignments = aggregate(
        bucketed, [*_MATCH_KEY, "span", "stretch"], shift="min(shift)"
    ).select(*_MATCH_KEY, "shift")
    expected = lookup(
        alignments,
        index.select("item", "item_position", "window_hash"),
        ["item"],
        "inner",
    )
    aligned = expected.selectExpr("*", "shift + item_position AS position")
    matched = lookup(
        aligned,
        window_hits.hint("merge"),
        [*corpus.KEY, "position", "window_hash"],
        "inner",
    )
    words = matched.selectExpr(
        *_MATCH_KEY, "shift", "item_position", "posexplode(words) AS (step, word)"
    )
    return aggregate(
        words,
        [*_MATCH_KEY, "shift"],
        shared="collect_set(struct(item_position + step AS place, word))",
    )


def _match_short_items(
    window_hits: DataFrame, short_items: DataFrame, rules: LeakRules
) -> DataFrame:
    phrase = _normalize_text("array_join(words, ' ')")
    phrases = aggregate(
        short_items.selectExpr("*", f"{phrase} AS phrase"),
        ["phrase", "item_words"],
        item_id="min(item_id)",
    )
    return lookup(
        window_hits.selectExpr("*", f"{phrase} AS phrase"), phrases, ["phrase"], "inner"
    ).selectExpr(
        *(
            *corpus.KEY,
            "item_id",
            f"item_words >= {rules.short_leak_words:d} AS leaked",
        ),
        *(
            "size(words) AS covered_words",
            "true AS copied",
            "true AS consistent",
            "0 AS changed_slots",
        ),
        *("position AS first_word", "position + size(words) - 1 AS last_word"),
        *(
            "sequence(position, position + size(words) - 1) AS positions",
            "true AS short",
        ),
    )


def _prepare_items(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Expand each ``wording`` into variants that tokenize differently, since case and punctuation delimit names.

    ``form`` is a hash of the original text's template, shared by items that differ only in their slots.
    """
    comma_separated = replace_pattern("text", r"\s++", ", ")
    unpunctuated = replace_pattern("text", r"\p{P}(?=\s)")
    variants = benchmark.where("text IS NOT NULL").selectExpr(
        "item_id",
        "xxhash64(lower(text)) AS wording",
        f"posexplode(array(text, lower(text), initcap(text), {comma_separated}, {unpunctuated})) AS (spelling, text)",
    )
    distinct = aggregate(
        with_template(variants, rules.units),
        ["wording", "words", "template"],
        item_id="min(item_id)",
        spelling="min(spelling)",
    )
    return distinct.selectExpr(
        *(
            "* EXCEPT (spelling)",
            "xxhash64(wording, words) AS item",
            f"{_word_count('words')} AS item_words",
        ),
        "min(IF(spelling = 0, xxhash64(template), NULL)) OVER (PARTITION BY wording) AS form",
    )


def _with_distinctive_words(
    items: DataFrame, index: DataFrame, rules: LeakRules
) -> DataFrame:
    """Add a distinctive-token mask (``own``), its word count (``own_words``) and the match threshold (``enough``)."""
    positions = "explode(sequence(item_position, item_position + width - 1)) AS place"
    common = aggregate(
        index.where("common").selectExpr("item", positions),
        ["item"],
        common="collect_set(place)",
    )
    return (
        items.join(common, "item", "left")
        .selectExpr("*", "array_size(common) <=> size(words) AS all_common")
        .selectExpr(
            "*",
            "transform(words, (_, at) -> all_common OR array_contains(common, at) IS NOT TRUE) AS own",
        )
        .selectExpr("*", "filter(words, (_, at) -> own[at]) AS own_entries")
        .selectExpr(
            *(*items.columns, "own", "all_common", "size(own_entries) AS own_size"),
            f"{_word_count('own_entries')} AS own_words",
            f"IF(all_common, item_words, {rules.evidence_words:d}) AS enough",
        )
    )


def _normalize_text(text: str) -> str:
    """Return SQL that lowercases ``text`` and collapses runs of hyphens and whitespace to a single space."""
    return replace_pattern(f"lower({text})", r"[-\s]++", " ")


def _word_count(tokens: str) -> str:
    """Return SQL that counts the words in a token array, including each word of a multi-word name or number."""
    joined = _normalize_text(f"array_join({tokens}, ' ')")
    return f"size(split({joined}, ' '))"


def _build_window_index(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Materialize all full-width item windows, plus narrower ones that hold a whole item or enough words for a copy.

    An item's anchors are its windows that are not ``common``, falling back to its rarest. If a window repeats
    within an item with the same context, only the first occurrence is an anchor.
    """
    has_min_words = f"{_word_count('slice(words, position + 1, width)')} >= least({rules.evidence_words:d}, item_words)"
    context_size = max(rules.evidence_words - rules.window, 0)
    left_size = f"least(position, {context_size})"
    windows = (
        _hash_windows(items, range(1, rules.window + 1))
        .where(
            f"width = {rules.window:d} OR item_words > size(words) AND {has_min_words}"
        )
        .selectExpr(
            *(
                "window_hash",
                "width",
                "item",
                "form",
                "position AS item_position",
                "size(words) AS entries",
            ),
            f"xxhash64({left_size}, slice(words, position - {left_size} + 1, {left_size} + width + {context_size})) AS surroundings",
        )
    )
    windows = materialize(windows)
    with_counts = lookup(
        windows,
        aggregate(windows, ["window_hash"], forms="count(DISTINCT form)"),
        ["window_hash"],
    )
    is_rarest = (
        "row_number() OVER (PARTITION BY item ORDER BY forms, item_position, width) = 1"
    )
    is_first = "row_number() OVER (PARTITION BY item, window_hash, surroundings ORDER BY item_position) = 1"
    is_common = f"forms >= {rules.common_from:d}"
    is_anchor = f"{is_rarest} OR {is_first} AND NOT {is_common}"
    return materialize(
        with_counts.selectExpr("*", f"{is_common} AS common", f"{is_anchor} AS anchor")
    )


def _hash_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute a ``window_hash`` for every ``position`` and ``width``.

    A window made up almost entirely of slots would match any table of numbers, so its words are hashed instead.
    """
    template = [
        f"IF(width > {offset}, template[position + {offset}], '')"
        for offset in range(max(widths))
    ]
    words = _normalize_text("array_join(slice(words, position + 1, width), ';')")
    num_slots = " + ".join(f"int(startswith({token}, '<'))" for token in template)
    starts = "IF(size(template) >= width AND size(words) > 0, sequence(0, size(words) - width), NULL)"
    return (
        df.selectExpr(
            "*",
            f"explode(IF(size(template) > 0, array({literal_list(widths)}), NULL)) AS width",
        )
        .selectExpr("*", f"explode({starts}) AS position")
        .selectExpr(
            "*",
            f"IF({num_slots} < width - 1, xxhash64({', '.join(template)}), xxhash64({words})) AS window_hash",
        )
    )


def _chain_segments(segments: DataFrame, drift: int) -> DataFrame:
    """Return each segment, plus the union of each chain of segments whose adjacent shifts differ by at most ``drift``.

    An item position covered by several segments is assigned to the longest, so no union is longer than the item.
    """
    by_shift = f"OVER (PARTITION BY {', '.join(_MATCH_KEY)} ORDER BY shift)"
    near_prev = f"shift - lag(shift) {by_shift} <= {drift:d}"
    near_next = f"lead(shift) {by_shift} - shift <= {drift:d}"
    candidates = (
        segments.selectExpr(
            "*",
            f"{near_prev} AS follows",
            f"{near_next} AS leads",
            "size(shared) AS part_size",
        )
        .selectExpr(
            "*",
            f"IF(follows OR leads, max(IF(follows, NULL, shift)) {by_shift}, NULL) AS chain",
        )
        .selectExpr("*", "stack(2, false, shift, true, chain) AS (chained, passage)")
        .where("passage IS NOT NULL")
        .selectExpr("* EXCEPT (shared)", "inline(shared)")
    )
    best_candidate = "max(struct(part_size, struct(place, place + shift AS position, word) AS entry))"
    positions = aggregate(
        candidates, [*_MATCH_KEY, "chained", "passage", "place"], claim=best_candidate
    )
    return aggregate(
        positions,
        [*_MATCH_KEY, "chained", "passage"],
        shared="sort_array(collect_list(claim.entry))",
    )


def _check_slots(passages: DataFrame, rules: LeakRules) -> DataFrame:
    """Compare each passage with its item. All arrays are bounded by the item's length.

    Slots are consistent if each item value always maps to the same replacement, and distinct names map
    to distinct names. An item with fewer tokens than a window must match in at least half of its words.
    """
    old = _normalize_text("words[s.place]")
    new = _normalize_text("s.word")
    pair = f"struct(s.place, s.position, template[s.place] AS kind, {old} AS old, {new} AS new)"
    substitutions = "array_distinct(transform(filter(pairs, p -> startswith(p.kind, '<')), p -> struct(p.kind, p.old, p.new)))"
    matches_half = f"IF(size(words) < {rules.window:d}, 2 * agreed_words >= own_words, 2 * size(agreed) >= size(telling))"
    compared = (
        passages.selectExpr("*", f"transform(shared, s -> {pair}) AS pairs")
        .selectExpr(
            "*",
            f"{substitutions} AS swaps",
            "filter(pairs, p -> own[p.place]) AS telling",
        )
        .selectExpr("*", "filter(telling, p -> p.old = p.new) AS agreed")
        .selectExpr("*", "filter(swaps, s -> s.kind = '<name>').new AS new_names")
        .selectExpr("*", f"{_word_count('agreed.old')} AS agreed_words")
        .selectExpr(
            "*",
            f"{_longest_run('telling')} >= least(enough, own_words) AS copied",
            "size(array_distinct(transform(swaps, s -> struct(s.kind, s.old)))) = size(swaps)"
            " AND size(array_distinct(new_names)) = size(new_names) AS consistent",
            "agreed_words >= enough"
            f" OR size(telling) >= IF(all_common, 1, {rules.coverage}) * own_size AND {matches_half} AS substantial",
        )
    )
    result = """struct(
        copied OR consistent AND substantial AS leaked, size(pairs) AS covered_words, copied, consistent,
        size(filter(pairs, p -> p.old != p.new)) AS changed_slots,
        array_min(pairs.position) AS first_word, array_max(pairs.position) AS last_word,
        pairs.position AS positions, false AS short)"""
    passage_keys = [*corpus.KEY, "wording", "chained", "passage"]
    best_matches = aggregate(
        compared, passage_keys, item_id="min(item_id)", verdict=f"max({result})"
    )
    return best_matches.select(*corpus.KEY, "wording", "item_id", "verdict.*")


def _longest_run(pairs: str) -> str:
    """Return SQL for the length of the longest run of matching words. A run may begin or end inside a full name."""

    def common_prefix_length(old: str, new: str) -> str:
        return f"size(filter({old}, (w, i) -> slice({old}, 1, i + 1) = slice({new}, 1, i + 1)))"

    old = "split(p.old, ' ')"
    new = "split(p.new, ' ')"
    prev_run = (
        "IF(p.place = seen.place + 1 AND p.position = seen.position + 1, seen.run, 0)"
    )
    run = f"IF(p.old = p.new, {prev_run} + size({old}), {common_prefix_length(f'reverse({old})', f'reverse({new})')})"
    longest = f"greatest(seen.longest, {prev_run} + IF(p.old = p.new, size({old}), {common_prefix_length(old, new)}))"
    return f"""aggregate(
        {pairs}, struct(0 AS place, 0 AS position, 0 AS run, 0 AS longest),
        (seen, p) -> struct(p.place, p.position, {run} AS run, {longest} AS longest)).longest"""


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another with the same ``wording``. A leak is dropped only inside another leak."""
    preceding = f"""OVER (
        PARTITION BY {', '.join(corpus.KEY)}, wording
        ORDER BY first_word, last_word DESC, leaked DESC, changed_slots, covered_words DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    max_end = f"IF(leaked, max(IF(leaked, last_word, NULL)) {preceding}, max(last_word) {preceding}) AS reached"
    return (
        passages.selectExpr("*", max_end)
        .where("(last_word <= reached) IS NOT TRUE")
        .drop("wording", "reached")
    )
