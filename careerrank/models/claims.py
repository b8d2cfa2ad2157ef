"""Extract claims from a career description and validate them against the career's profile.

A claim is a score value, a prime season count, a period, a grade or a comparison. The pattern structure
is defined here, and the terms come from a ``Vocabulary``. Because language is imprecise, a claim is false
only if it is inconsistent with the scores, and a negated claim only if what it negates is definitely true.
No vocabulary is complete, so a sentence is reported as unchecked if it mentions a quantity or a score
outside any extracted claim.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from careerrank.config import CAREER_SCORES
from careerrank.functions.literals import literal, literal_list
from careerrank.functions.seasons import start_year
from careerrank.models.descriptions import LONGEVITY_TIERS, SCORE_TIERS

# Tolerances, in standard deviations, within which two scores may be called equal or ranked in either order.
LEVEL_MARGIN = 1.0
ORDER_MARGIN = 0.25

NUMBER_WORDS = """
    one two three four five six seven eight nine ten
    eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty
""".split()

# Other English words that express a quantity.
QUANTITY_WORDS = """
    thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen decade
    once twice thrice half double triple couple handful few several many numerous countless
""".split()

_LINKING_VERB_PATTERN = r"(?::| (?:is|was|were|looks|looked|proved|rates as|remained)(?:n't)?)(?: [a-z]++){0,2}? "
_SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])\s++|\n\s*+"
_SPAN_YEARS = f"{start_year('prime_span_end')} - {start_year('prime_span_start')} + 1"


class Grade(NamedTuple):
    """The ``[low, high)`` score ranges in which a grade is plausible (``fits``) and certain (``undeniable``)."""

    fits: tuple[float, float]
    undeniable: tuple[float, float]


_ELITE, _STRONG, _LONG, _DURABLE = *SCORE_TIERS.values(), *LONGEVITY_TIERS.values()

# Terms that descriptions use to name each score, grade a score and grade the length of a prime.
SCORE_NAMES = {
    "peak_z": "peak|dominance|per-minute",
    "winning_z": "winning|(?:share of )?team success",
    "era_score": "era|efficiency|shooting|plus-minus|all-a?round impact",
    "longevity_z": "longevity|staying power|durability",
}
GRADES = {
    "elite": Grade((_ELITE, math.inf), (_ELITE, math.inf)),
    "strong": Grade((_STRONG, _ELITE), (_STRONG, math.inf)),
    "solid": Grade((-math.inf, _STRONG), (0.0, _STRONG)),
    "exceptional|extraordinary|historic|outstanding|superb": Grade(
        (_STRONG, math.inf), (_ELITE, math.inf)
    ),
    "average|middling|modest|ordinary": Grade((-math.inf, _STRONG), (-0.5, 0.5)),
    "below-average|negative|poor|weak": Grade((-math.inf, 0.0), (-math.inf, -0.5)),
}
LONGEVITY_GRADES = {
    "extended|lengthy|long|sustained": Grade((_DURABLE, math.inf), (_LONG, math.inf)),
    "durable": Grade((_DURABLE, _LONG), (_DURABLE, math.inf)),
    "brief|fleeting|short|short-lived": Grade((-math.inf, _DURABLE), (-math.inf, 0.0)),
}


@dataclass(frozen=True)
class Vocabulary:
    """Regex alternations for lower-case text. ``outside`` matches external facts that the scores do not cover."""

    scores: Mapping[str, str] = field(default_factory=SCORE_NAMES.copy)
    grades: Mapping[str, Grade] = field(default_factory=GRADES.copy)
    lengths: Mapping[str, Grade] = field(default_factory=LONGEVITY_GRADES.copy)
    measures: str = (
        "adjusted|form|impact|level|mark|output|play|production|rating|scores?|value|z"
    )
    primes: str = "prime|peak|reign|run|stretch"
    ahead: str = (
        r"above|ahead of|beats?|dwarf\w*|exceed\w*|makes up for|outpace\w*|outr[au]ns?|outweigh\w*|surpass\w*|tops"
        r"|(?:better|bigger|greater|higher|more|stronger) than"
    )
    behind: str = (
        r"behind|below|lag\w*|trail\w*|(?:fewer|less|lower|smaller|weaker|worse) than"
    )
    level: str = (
        r"equal\w*(?: to)?|(?:keeps|kept) pace with|level with|match\w*|on (?:a )?par with"
    )
    denials: str = (
        r"far from|hardly|lack\w*|neither|never|no(?! doubt| one)|nor|not(?! just| only)|without|[a-z]+n't"
    )
    outside: str = (
        r"all-stars?|champions?(?:hips?)?|coach(?:e[ds])?|college|finals|game (?:\d|one|two|three|four|five|six|seven)"
        r"|hall of famer?|injur(?:ed|ies|y)|medals?|mvps?|olympics?|playoffs?|postseason|titles?|traded"
        r"|rings(?! true| false| hollow)"
        r"|troph(?:y|ies)|triple-doubles?|\w+ of the year|\d[\d.]*[ -](?:assist|block|point|rebound|steal)s?"
    )


class _ClaimRule(NamedTuple):
    """A regex, with SQL predicates on the matched ``claim`` for whether it can be true and whether it must be."""

    pattern: str
    fits: str
    undeniable: str


def false_claims(text_col: str, vocabulary: Vocabulary) -> str:
    """Return SQL that extracts, verbatim, the claims in lower-case ``text_col`` that the profile contradicts."""

    def contradicted_claims_expr(rule: _ClaimRule) -> str:
        is_false = f"IF({_claim_contains(_negation_pattern(vocabulary))}, ({rule.undeniable}) IS TRUE, ({rule.fits}) IS NOT TRUE)"
        return f"filter({_extract_claims(text_col, rule, vocabulary)}, claim -> {is_false})"

    return f"array_distinct(concat({', '.join(map(contradicted_claims_expr, _build_claim_rules(vocabulary)))}))"


def unchecked_sentences(text_col: str, vocabulary: Vocabulary) -> str:
    """Return SQL for the sentences in lower-case ``text_col`` with a quantity or score name not in their claims."""
    quantities = "|".join(NUMBER_WORDS + QUANTITY_WORDS)
    term_pattern = literal(
        rf"\d++(?:\.\d++)?|\b(?:(?:{quantities})s?|{'|'.join(vocabulary.scores.values())})\b"
    )
    claims = ", ".join(
        _extract_claims("sentence", rule, vocabulary)
        for rule in _build_claim_rules(vocabulary)
    )
    mentioned, checked = (
        f"regexp_extract_all({source}, {term_pattern}, 0)"
        for source in ("sentence", f"concat_ws(';', {claims})")
    )
    sentences = (
        f"array_distinct(split({text_col}, {literal(_SENTENCE_BOUNDARY_PATTERN)}))"
    )
    return f"filter({sentences}, sentence -> sentence RLIKE {term_pattern} AND size(array_except({mentioned}, {checked})) > 0)"


def outside_facts(text_col: str, vocabulary: Vocabulary) -> str:
    """Return SQL for the mentions of honours, single games and other external facts in lower-case ``text_col``."""
    return f"regexp_extract_all({text_col}, {literal(_word_pattern(vocabulary.outside))}, 0)"


def _build_claim_rules(words: Vocabulary) -> list[_ClaimRule]:
    return [
        build_rule(words)
        for build_rule in (
            _score_value_rule,
            _season_count_rule,
            _period_rule,
            _grade_rule,
            _longevity_rule,
            _comparison_rule,
            _continuity_rule,
        )
    ]


def _negation_pattern(words: Vocabulary) -> str:
    return rf"\b(?:{words.denials})\b"


def _extract_claims(text_col: str, rule: _ClaimRule, words: Vocabulary) -> str:
    """Return SQL that extracts all matches of ``rule``, each including any negation shortly before it."""
    pattern = rf"(?:{_negation_pattern(words)}(?: (?!and\b|but\b|yet\b)[a-z]++){{0,3}}? )?(?:{rule.pattern})"
    return f"regexp_extract_all({text_col}, {literal(pattern)}, 0)"


def _score_value_rule(words: Vocabulary) -> _ClaimRule:
    """Build the rule that checks a number against the score named next to it. A bare z may refer to any score."""
    decimal = r"(?<![\w.])[-+]?\d*+\.\d++(?! ?%| per)"
    number = (
        rf"(?:{decimal}|(?<=score of |[=:] |=)[-+]?\d\d?(?![\w-]|\.\d| season| year))"
    )
    gap = rf"(?:(?!{_score_mention_pattern(words)}|\b(?:and|by|gap|margin|shift)\b)[^\d.;!?\n]){{1,40}}?"
    pattern = rf"(?:{_score_mention_pattern(words)}|\bz(?:-score)?\b){gap}{number}\)?|{decimal} (?:for |in |on )?{_score_mention_pattern(words)}"
    claimed_value = _extract_from_claim(r"[-+]?\d*\.?\d+")
    tolerance = f"0.5001 * pow(0.1, length({_extract_from_claim(r'(?<=[.])[0-9]+')}))"
    scores = f"IF({_claim_contains(_score_mention_pattern(words))}, array({_mentioned_score_expr(words)}), array({', '.join(CAREER_SCORES)}))"
    predicate = f"exists({scores}, score -> {_value_matches_claim('score', f'double({claimed_value})', tolerance, words)})"
    return _ClaimRule(pattern, predicate, predicate)


def _season_count_rule(words: Vocabulary) -> _ClaimRule:
    """Build the rule for prime season counts. A number of years may also match the length of the prime span."""
    number = rf"(?<![\w.-])(?:\d{{1,3}}|{'|'.join(NUMBER_WORDS)})\b"
    seasons = r"(?:season|year)s?\b"
    bounded = (
        rf"(?:\b(?:{words.ahead}|{words.behind}|under|at least|at most) )?{number}"
    )
    pattern = (
        rf"{bounded}(?: [a-z]++)? (?:prime|elite|peak) {seasons}"
        rf"|{bounded}[ -]{seasons}(?: [a-z]++){{0,2}}? (?:{words.primes}|top)\b"
        rf"|\b(?:prime|elite) {seasons}: ?{number}|\b(?:{words.primes})(?: [a-z]++){{0,3}}? {bounded} {seasons}"
    )
    word_value = f"array_position(array({literal_list(NUMBER_WORDS)}), {_extract_from_claim(number)})"
    claimed_count = (
        f"coalesce(try_cast({_extract_from_claim(number)} AS int), {word_value})"
    )
    counts = f"array(prime_season_count, IF({_claim_contains('years?|spann?(?:ed|ing|s)')}, {_SPAN_YEARS}, prime_season_count))"
    predicate = f"exists({counts}, known -> {_value_matches_claim('known', claimed_count, '0', words, over=False)})"
    return _ClaimRule(pattern, predicate, predicate)


def _period_rule(words: Vocabulary) -> _ClaimRule:
    """Build the rule for seasons and years. A range must equal the prime span; a single one must fall within it."""
    year = r"(?<![\w.-])(?:19|20)\d\d(?:-\d\d)?\b"
    years = f"regexp_extract_all(claim, {literal(year)}, 0)"

    def between(place: int, first: str, last: str) -> str:
        claimed = f"element_at({years}, {place})"
        return f"{start_year(claimed)} BETWEEN {start_year(first)} AND {start_year(last)} + int(length({claimed}) = 4)"

    start, end = "prime_span_start", "prime_span_end"
    predicate = f"IF(size({years}) = 1, {between(1, start, end)}, {between(1, start, start)} AND {between(-1, end, end)})"
    return _ClaimRule(
        rf"{year}(?:(?: to | through | until | ?[–—] ?| - ){year})?", predicate, "false"
    )


def _grade_rule(words: Vocabulary) -> _ClaimRule:
    grade = _word_pattern("|".join(words.grades))
    score = _score_mention_pattern(words)
    pattern = rf"{grade}(?: career| for| in| overall)? {score}|{score}(?: \([^()]{{1,20}}\))?{_LINKING_VERB_PATTERN}{grade}"
    return _build_graded_rule(pattern, _mentioned_score_expr(words), words.grades)


def _longevity_rule(words: Vocabulary) -> _ClaimRule:
    length = _word_pattern("|".join(words.lengths))
    prime = _word_pattern(words.primes)
    pattern = rf"(?<!in the ){length}(?:(?:,| and| but) [a-z]++)? {prime}|{prime}{_LINKING_VERB_PATTERN}{length}"
    return _build_graded_rule(pattern, "longevity_z", words.lengths)


def _comparison_rule(words: Vocabulary) -> _ClaimRule:
    relation = _word_pattern(f"{words.ahead}|{words.behind}|{words.level}")
    pattern = rf"{_score_mention_pattern(words)}(?: [a-z']++){{0,3}}? {relation} (?:the |his |her |their |its )?{_score_mention_pattern(words)}"
    diff = (
        f"({_mentioned_score_expr(words)} - {_mentioned_score_expr(words, place=-1)})"
    )

    def build_predicate(order_margin: float, level_margin: float) -> str:
        return (
            f"CASE WHEN {_claim_contains(words.ahead)} THEN {diff} >= {-order_margin} "
            f"WHEN {_claim_contains(words.behind)} THEN {diff} <= {order_margin} ELSE abs({diff}) <= {level_margin} END"
        )

    return _ClaimRule(
        pattern,
        build_predicate(ORDER_MARGIN, LEVEL_MARGIN),
        build_predicate(-ORDER_MARGIN, ORDER_MARGIN),
    )


def _continuity_rule(words: Vocabulary) -> _ClaimRule:
    """Build the rule for claims about whether the prime seasons were consecutive."""
    consecutive = "consecutive|straight|unbroken|uninterrupted"
    interrupted = r"\b(?:broken|distinct|interrupted|second|separate|split) (?:prime|peak|high point)s?\b(?! season| year)"
    predicate = (
        f"{_claim_contains(consecutive)} = ({_SPAN_YEARS} <= prime_season_count)"
    )
    return _ClaimRule(
        rf"{interrupted}|\b(?:{consecutive}) (?:{words.primes}|elite)\b",
        predicate,
        predicate,
    )


def _build_graded_rule(
    pattern: str, score_expr: str, grades: Mapping[str, Grade]
) -> _ClaimRule:
    """Build a rule that checks a score against grade ranges. A null score gets the lowest grade, as with tiers."""
    value = f"coalesce({score_expr}, {literal(-math.inf)})"

    def build_predicate(ranges: list[tuple[float, float]]) -> str:
        cases = (
            f"WHEN {_claim_contains(word)} THEN {value} >= {literal(low)} AND {value} < {literal(high)}"
            for word, (low, high) in zip(grades, ranges)
        )
        return f"CASE {' '.join(cases)} END"

    return _ClaimRule(
        pattern, *(build_predicate(list(ranges)) for ranges in zip(*grades.values()))
    )


def _value_matches_claim(
    actual: str, claimed: str, tolerance: str, words: Vocabulary, over: bool = True
) -> str:
    """Return a SQL predicate for whether ``actual`` satisfies the ``claimed`` value or bound within ``tolerance``."""
    at_least = f"{words.ahead}|at least{'|over' * over}"
    at_most = f"{words.behind}|at most|under"
    return (
        f"CASE WHEN {_claim_contains(at_least)} THEN {actual} >= {claimed} - {tolerance} "
        f"WHEN {_claim_contains(at_most)} THEN {actual} <= {claimed} + {tolerance} ELSE abs({actual} - {claimed}) <= {tolerance} END"
    )


def _score_mention_pattern(words: Vocabulary) -> str:
    names = "|".join(words.scores.values())
    return rf"\b(?:{names})(?:[ -](?:{names}|{words.measures})\b){{0,4}}+\b"


def _mentioned_score_expr(words: Vocabulary, place: int = 1) -> str:
    """Return SQL for the value of the first (``place=1``) or last (``place=-1``) score mentioned in the claim."""
    mention = f"try_element_at(regexp_extract_all(claim, {literal(_score_mention_pattern(words))}, 0), {place})"
    cases = (
        f"WHEN {mention} RLIKE {literal(f'^(?:{name})')} THEN {score}"
        for score, name in words.scores.items()
    )
    return f"CASE {' '.join(cases)} END"


def _word_pattern(alternatives: str) -> str:
    return rf"(?<![\w-])(?:{alternatives})\b"


def _claim_contains(alternatives: str) -> str:
    return f"(claim RLIKE {literal(_word_pattern(alternatives))})"


def _extract_from_claim(pattern: str) -> str:
    return f"regexp_extract(claim, {literal(pattern)}, 0)"
