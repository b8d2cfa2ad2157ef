"""Test leak detection against a naive search and on questions with substituted slot values. All items are synthetic."""

import random
import re

import pytest

from careerrank.llm import decontamination, queries
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, executed_plan, create_df

DISTANCE_TEMPLATE = (
    "{} walks {} each day and {} walks {}. How much farther does {} walk than {}?"
)
DISTANCE_QUESTION = DISTANCE_TEMPLATE.format(
    "Alice", "3 miles", "Bob", "2 miles", "Alice", "Bob"
)
STORY = generate_prose(77, 40)
NUMERIC_TEXT = " ".join(map(str, range(100, 116)))
PLUMS_TEMPLATE = "If {} gives {} of {} plums to {}, {} keeps the rest. How many plums has {} left in the basket after that?"
PLUMS_QUESTION = PLUMS_TEMPLATE.format(
    "Mary Ann", "twenty-five", "her", "Tom", "she", "Mary Ann"
)
TEXT_WITH_NAMES = f"{generate_prose(79, 14)} Ada Byron. Tom {generate_prose(80, 14)}"
BENCHMARK_ITEMS = [
    (1, DISTANCE_QUESTION),
    (2, STORY),
    (3, STORY),
    (4, NUMERIC_TEXT),
    (5, "Too short"),
    (6, None),
    (None, ""),
]
BENCHMARK_ITEMS += [(7, PLUMS_QUESTION), (8, TEXT_WITH_NAMES)]

CONTAMINATED_TEXTS = {
    "as written": DISTANCE_QUESTION,
    "other values": DISTANCE_TEMPLATE.format(
        "Zoë", "1,200.5 km", "Ravi", "7km", "Zoë", "Ravi"
    ),
    "names swapped": DISTANCE_TEMPLATE.format(
        "Bob", "3 miles", "Alice", "2 miles", "Bob", "Alice"
    ),
    "lower case": DISTANCE_QUESTION.lower(),
    "title case": DISTANCE_QUESTION.title(),
    "a part in title case": " ".join(STORY.title().split()[5:18]),
    "shouted": DISTANCE_QUESTION.upper().replace(" ", "!!\n"),
    "a part": " ".join(STORY.split()[5:18]),
    "figures": NUMERIC_TEXT,
    "full names": DISTANCE_TEMPLATE.format(
        "Zoë Li", "9 km", "Ravi Das Gupta", "7 km", "Zoë\nLi", "Ravi Das Gupta"
    ),
    "after a heading": "Question: "
    + DISTANCE_TEMPLATE.format("Zoë", "9 km", "Ravi", "7 km", "Zoë", "Ravi"),
    "numbers in words": DISTANCE_TEMPLATE.format(
        "Zoë", "Forty-two km", "Ravi", "seventeen km", "Zoë", "Ravi"
    ),
    "shorter values and other pronouns": PLUMS_TEMPLATE.format(
        "Ravi", "4", "his", "Mia", "he", "Ravi"
    ),
    "a full name in lower case": PLUMS_QUESTION.lower(),
    "a full name torn apart": PLUMS_QUESTION.replace(" ", " / "),
    "at the end of a long text": f"{generate_prose(5, 60_000)} {STORY}",
}
CLEAN_TEXTS = {
    "a name that changes": DISTANCE_TEMPLATE.format(
        "Zoë", "9 km", "Ravi", "7 km", "Mia", "Ravi"
    ),
    "two people made one": DISTANCE_TEMPLATE.format(
        "Zoë", "9 km", "Zoë", "7 km", "Zoë", "Zoë"
    ),
    "a unit that changes": DISTANCE_TEMPLATE.format(
        "Zoë", "9 km", "Ravi", "7 hours", "Zoë", "Ravi"
    ),
    "a surname that changes": DISTANCE_TEMPLATE.format(
        "Zoë Li", "9 km", "Ravi", "7 km", "Zoë Wu", "Ravi"
    ),
    "words that only start like numbers": DISTANCE_TEMPLATE.format(
        "Zoë", "tense km", "Ravi", "often km", "Zoë", "Ravi"
    ),
    "too small a part": " ".join(STORY.split()[5:17]),
    "another title": generate_prose(78, 40).title(),
    "other figures": " ".join(map(str, range(500, 600))),
    "a short item": "Too short",
}


@pytest.fixture
def benchmark(spark):
    return create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS)


def test_sample_leaks_match_naive_ngram_search(
    spark, sql_tables, sample_folder, sample_rows
):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for text, in sql_tables(sample_folder).rows("SELECT text FROM benchmark")
        )
    )
    expected = [
        (row[0], not benchmark_ngrams.isdisjoint(extract_ngrams(row[1])))
        for row in sample_rows
    ]
    assert any(leaked for _, leaked in expected)
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_folder).select("doc_id", "contaminated"),
        expected,
    )


def test_slots_must_be_filled_consistently(spark, benchmark):
    cases = CONTAMINATED_TEXTS | CLEAN_TEXTS
    rows = [
        (100 + n, f"{generate_prose(n, 18)} {text} {generate_prose(500 + n, 9)}")
        for n, text in enumerate(cases.values())
    ]
    flagged_rows = decontamination.flag_contaminated(
        documents(spark, EDGE_CASE_ROWS + rows + rows[:1]), benchmark
    ).collect()
    assert len(flagged_rows) == len(EDGE_CASE_ROWS) + len(cases) + 1
    contaminated_cases = [
        list(cases)[row.doc_id - 100] for row in flagged_rows if row.contaminated
    ]
    assert sorted(contaminated_cases) == sorted([*CONTAMINATED_TEXTS, "as written"])


@pytest.mark.parametrize("windows_per_pass", [10**6, 30])
def test_passages_report_item_id_and_word_offsets(spark, benchmark, windows_per_pass):
    docs_df = documents(
        spark,
        [(1, f"So: {CONTAMINATED_TEXTS['other values']}"), (None, f"one, two {STORY}")],
    )
    leaks_df = decontamination.find_passages(
        docs_df, benchmark, windows_per_pass=windows_per_pass
    ).where("leaked")
    columns = [
        "doc_id",
        "item_id",
        "copied",
        "changed_slots",
        "first_word",
        "last_word",
    ]
    assert_same_rows(
        leaks_df.select(columns), [(1, 1, False, 8, 1, 19), (None, 2, True, 0, 2, 41)]
    )


def test_leak_counts_once_regardless_of_name_boundaries(spark, benchmark):
    docs_df = documents(
        spark,
        enumerate(
            [
                TEXT_WITH_NAMES,
                TEXT_WITH_NAMES.replace(".", ""),
                TEXT_WITH_NAMES.lower(),
                f"{TEXT_WITH_NAMES} {TEXT_WITH_NAMES}",
            ]
        ),
    )
    flagged_df = decontamination.flag_contaminated(docs_df, benchmark).select(
        "doc_id", "leaks", "covered_words"
    )
    assert_same_rows(flagged_df, [(0, 1, 30), (1, 1, 29), (2, 1, 31), (3, 2, 60)])


def test_merges_matches_across_small_insertions_and_deletions(spark, benchmark):
    story_words = STORY.split()
    texts = [
        DISTANCE_QUESTION.replace("2 miles", "two hundred meters"),
        " ".join(story_words[:10] + story_words[11:21]),
        " ".join(
            [
                *story_words[:9],
                "so",
                *story_words[9:18],
                "and so on",
                *story_words[18:27],
            ]
        ),
        DISTANCE_TEMPLATE.format(
            "Zoë", "9 km", "Ravi", "two hundred meters", "Mia", "Ravi"
        ),
        " ".join([*story_words[:10], generate_prose(3, 50), *story_words[10:20]]),
        " ".join(story_words[:8] * 3),
    ]
    flagged_df = decontamination.flag_contaminated(
        documents(spark, enumerate(texts)), benchmark
    )
    expected = [(0, 1, 18), (1, 1, 20), (2, 1, 27), (3, 0, 0), (4, 0, 0), (5, 0, 0)]
    assert_same_rows(flagged_df.select("doc_id", "leaks", "covered_words"), expected)


def test_each_word_of_full_name_counts_toward_match_length(spark):
    short_item = "When did Martin Luther King meet Rosa Parks in Alabama?"
    too_short_item = "Did Mary Ann Lee meet Tom Wu?"
    excerpt = "Mary Ann Lee met Ravi Das Gupta and Zoë Li Wu at noon"
    items = [
        short_item,
        too_short_item,
        f"{generate_prose(81, 20)} {excerpt} {generate_prose(82, 20)}",
        "the big red dog and small blue cat",
    ]
    leaked_texts = [
        short_item,
        short_item.replace("Rosa Parks", "Tom"),
        excerpt,
        f"{excerpt.removeprefix('Mary ')} {generate_prose(82, 1)}",
    ]
    clean_texts = [
        too_short_item,
        excerpt.removesuffix(" noon"),
        excerpt.removeprefix("Mary "),
        "the Smiths and Joneses",
    ]
    docs_df = documents(
        spark,
        enumerate(
            f"{generate_prose(1, 5)} {text} {generate_prose(2, 5)}"
            for text in leaked_texts + clean_texts
        ),
    )
    flagged_df = decontamination.flag_contaminated(
        docs_df, create_df(spark, "item_id bigint, text string", enumerate(items))
    )
    assert_same_rows(
        flagged_df.select("doc_id", "leaks"),
        enumerate([1] * len(leaked_texts) + [0] * len(clean_texts)),
    )


def test_empty_corpus_or_benchmark_yields_no_leaks(spark, benchmark):
    docs_df = documents(spark, [(1, DISTANCE_QUESTION)])
    assert decontamination.flag_contaminated(docs_df.limit(0), benchmark).isEmpty()
    assert (
        not decontamination.flag_contaminated(docs_df, benchmark.limit(0))
        .first()
        .contaminated
    )


def test_window_explode_and_join_share_codegen_stage(
    spark, benchmark, configure, written_plans
):
    """Separate codegen stages would copy the document's words for every window."""
    configure({"spark.sql.adaptive.enabled": "false"})
    passages_df = decontamination.find_passages(
        documents(spark, [(1, DISTANCE_QUESTION)]), benchmark
    )
    same_stage_pattern = r"(?s)\*\((\d+)\) BroadcastHashJoin \[window_hash.*\*\(\1\) Generate explode\(if"
    assert re.search(same_stage_pattern, written_plans[-1])
    assert not re.search(
        "Python|Arrow", "".join([*written_plans, executed_plan(passages_df)])
    )


def collect_contamination_flags(
    spark, items: list[str], texts: list[str], **rules
) -> list:
    benchmark_df = create_df(spark, "item_id bigint, text string", enumerate(items))
    docs_df = documents(spark, enumerate(texts))
    return sorted(
        decontamination.flag_contaminated(
            docs_df, benchmark_df, decontamination.LeakRules(**rules)
        ).collect()
    )


def test_short_items_require_full_match_and_are_counted_separately(spark):
    question = "What is the capital of Australia?"
    texts = [
        f"Quiz time. {question} Think!",
        question.upper(),
        question.replace("Australia", "Peru"),
        "Yes, oh yes.",
        "What is",
    ]
    actual = [
        (row.contaminated, row.short_hits, row.covered_words)
        for row in collect_contamination_flags(spark, [question, "Yes"], texts)
    ]
    assert actual == [
        (True, 1, 6),
        (True, 1, 6),
        (False, 0, 0),
        (False, 2, 0),
        (False, 0, 0),
    ]


def test_shared_boilerplate_yields_no_leaks_or_candidate_passages(spark):
    instruction = "read the question below with care and say which of the following statements is most likely"
    items = [
        f"{instruction} {'what ' * (n < 2)}{generate_prose(n, 3 + n % 15)}"
        for n in range(60)
    ]
    clean_texts = [
        f"{generate_prose(900 + n, 5)} {instruction} zz{generate_prose(900 + n, 20)}"
        for n in range(1, 40)
    ]
    benchmark_df = create_df(spark, "item_id bigint, text string", enumerate(items))
    assert decontamination.find_passages(
        documents(spark, enumerate(clean_texts)), benchmark_df
    ).isEmpty()
    texts = [f"{instruction} what else", items[15], items[14].removeprefix(instruction)]
    assert [
        (row.leaks, row.covered_words)
        for row in collect_contamination_flags(spark, items, texts)
    ] == [(0, 0), (1, 19), (1, 17)]


def test_repetitive_text_does_not_double_count_covered_words(spark):
    (result,) = collect_contamination_flags(spark, ["0 " * 100], ["0 " * 8000])
    assert result.covered_words == 8000 and result.leaks <= 2 * 80


def test_detects_templated_questions_with_substituted_values(spark):
    templates = [
        "A tank holds {a} {unit}s and loses {b} {unit}s per {time}. When is it empty?",
        "{who} pours {a} {unit}s of oil into a drum and {whom} takes {b} {unit}s out. How much does {who} have left?",
        "If {who} fills {a} jars per {time} and {whom} fills {b}, how long do they need for the whole shelf?",
    ]
    rng = random.Random(0)
    names = ["Ana", "Ravi Das", "Zoë", "Tom", "Mary Ann Lee"]

    def fill_template(template: str) -> str:
        (a, b), (who, whom) = rng.sample(
            [*range(2, 900), "twelve", "forty-two"], 2
        ), rng.sample(names, 2)
        unit = rng.choice(["gallon", "liter", "barrel"])
        time = rng.choice(["hour", "minute", "day"])
        return template.format(a=a, b=b, who=who, whom=whom, unit=unit, time=time)

    texts = [
        f"{generate_prose(n, 9)} {fill_template(templates[n % 3])} {generate_prose(900 + n, 5)}"
        for n in range(150)
    ]
    flagged_rows = collect_contamination_flags(
        spark,
        list(map(fill_template, templates)),
        texts,
        units=(*decontamination.UNITS, "barrel"),
    )
    assert all(row.contaminated for row in flagged_rows)


def test_flags_match_naive_template_matcher(spark):
    """The reference tries every offset in every text. No words are inserted into the item, so alignment cannot drift."""
    slot_values = {"<name>": ["Ana", "Tom", "Mia"], "<number>": ["3", "7", "12"]}
    slot_types = {
        value: slot_type
        for slot_type, values in slot_values.items()
        for value in values
    }
    item = "when Ana buys 3 plums and Tom buys 7 pears at the old market does Ana carry 3 more than Tom does".split()

    def has_leak_at(words: list[str], offset: int) -> bool:
        aligned = dict(enumerate(words, -offset))
        matches = [
            slot_types.get(old, old)
            == slot_types.get(aligned.get(pos), aligned.get(pos))
            for pos, old in enumerate(item)
        ]
        covered = {
            pos + step
            for pos in range(len(item) - 7)
            if all(matches[pos : pos + 8])
            for step in range(8)
        }
        exact_matches = {pos for pos in covered if item[pos] == aligned[pos]}
        substitutions = {
            (item[pos], aligned[pos]) for pos in covered if item[pos] in slot_types
        }
        new_names = [new for _, new in substitutions if slot_types[new] == "<name>"]
        is_consistent = len(dict(substitutions)) == len(substitutions) and len(
            set(new_names)
        ) == len(new_names)
        meets_threshold = (
            len(exact_matches) >= 13
            or len(covered) >= 0.8 * len(item)
            and 2 * len(exact_matches) >= len(covered)
        )
        return (
            is_consistent
            and meets_threshold
            or any(
                exact_matches >= set(range(start, start + 13))
                for start in exact_matches
            )
        )

    rng, texts = random.Random(1), []
    for _ in range(300):
        replacements = {
            value: rng.choice(slot_values[slot_type])
            for value, slot_type in slot_types.items()
        }
        noise_words = [
            rng.choice(slot_values.get(slot_types.get(word), ["other"]))
            for word in item
        ]
        words = [
            noise if rng.random() < 0.06 else replacements.get(word, word)
            for word, noise in zip(item, noise_words)
        ]
        texts.append(["so"] * rng.randint(0, 3) + words[rng.choice([0, 0, 4, 9]) :])
    expected = [
        any(has_leak_at(words, offset) for offset in range(-len(item), len(words)))
        for words in texts
    ]
    assert 50 < sum(expected) < 250
    assert [
        row.contaminated
        for row in collect_contamination_flags(
            spark, [" ".join(item)], list(map(" ".join, texts))
        )
    ] == expected
