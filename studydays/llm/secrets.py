"""Secret scanning with three fixed regex patterns and high-entropy string detection."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studydays.llm.documents import let, select_document_texts

PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_ASSIGNED_CHARS = 12

# High-entropy false positives. Full matches: numbers, words, identifiers and paths made of words, and keys with
# a documentation-style EXAMPLE suffix. Substring matches: UUIDs, placeholders, and sequential letters or digits.
ALLOW_LIST = (
    r"^[0-9_/+-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[_/-][0-9]*+)++$",
    r"^[A-Z]*+[a-z]*+$",
    r"^[a-z]*+[0-9]*+(?:[A-Z][a-z]++[0-9]*+){2,}+$",
    r"^[A-Z]?[a-z]*+[0-9]*+(?:[_/-][A-Z]?[a-z]*+[0-9]*+)++$",
    r"^.*[A-Za-z0-9]EXAMPLE(?:KEY)?$",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)example|placeholder|changeme|redacted",
    r"0123456789|abcdefghij[k-z]*+|ABCDEFGHIJ[K-Z]*+",
)

# Sum c * log2(c) as fixed-point integers to avoid floating-point drift over long strings.
_FIXED_POINT_SCALE = 1 << 30


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flag a run of ``alphabet`` if any ``window``-length substring reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        return _min_run_pattern(self.alphabet, self.window)


# Each threshold detects at least 98% of random keys over its alphabet that are exactly one window long.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.4),
    CharacterClass("entropy_base36", string.ascii_lowercase + string.digits, 20, 3.4),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.7
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``start``, ``end`` and ``entropy``.

    Offsets are in code points, and ``end`` is exclusive. Matches of the same kind are leftmost and non-overlapping;
    different kinds may overlap. Fixed-pattern findings span the full match and have null entropy. Substrings matching
    ``allow_list`` are excluded from the sliding-window entropy, but a finding still spans the whole run. Secret values
    are not returned. Null and empty texts have no findings, and runtime is linear in text length.
    Duplicate and null ids, extra columns and empty tables follow the package conventions.
    """
    kind, match = F.col("kind"), F.col("match")
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
    unmasked_parts = F.split(match, allow_pattern) if allow_list else F.array(match)

    def max_unmasked_entropy(rule: CharacterClass) -> Column:
        parts = F.filter(unmasked_parts, lambda part: F.length(part) >= rule.window)
        return F.array_max(
            F.transform(
                parts, lambda part: peak_entropy(part, rule.alphabet, rule.window)
            )
        )

    entropy = F.lit(None).cast("double")
    is_high_entropy = F.lit(False)
    for rule in rules:
        entropy = F.when(kind == rule.kind, max_unmasked_entropy(rule)).otherwise(
            entropy
        )
        is_high_entropy |= (kind == rule.kind) & (F.col("entropy") >= rule.min_bits)
    is_fixed_pattern = kind.isin(*PATTERNS)
    is_too_short = (kind == "assign") & (
        F.length(F.regexp_extract(match, PATTERNS["assign"], 2)) < MIN_ASSIGNED_CHARS
    )

    matches = _locate_matches(select_document_texts(docs), rules).where(~is_too_short)
    scored_matches = matches.select(
        "doc_id", "kind", "start", "end", F.explode(F.array(entropy)).alias("entropy")
    )
    return scored_matches.where(is_fixed_pattern | is_high_entropy)


def peak_entropy(text: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a string over ``alphabet``.

    Entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Each step increments the count
    of the incoming character, decrements that of the outgoing one, and updates those two terms of the sum.
    """
    terms = F.array(
        *(
            F.lit(round(_FIXED_POINT_SCALE * c * math.log2(max(c, 1)))).cast("long")
            for c in range(window + 1)
        )
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def build_steps(codes: Column) -> Column:
        def build_step(code: Column, i: Column) -> Column:
            outgoing = F.coalesce(F.get(codes, i - window), F.lit(-1))
            return F.struct(
                code.alias("enters"),
                outgoing.alias("leaves"),
                (i >= window - 1).alias("is_full"),
            )

        return F.transform(codes, build_step)

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]

        def delta(code: Column, increment: int) -> Column:
            count = F.get(counts, code)
            return F.coalesce(
                F.get(terms, count + increment) - F.get(terms, count), F.lit(0)
            )

        total = acc["total"] + F.when(
            incoming != outgoing, delta(incoming, 1) + delta(outgoing, -1)
        ).otherwise(0)
        new_counts = F.transform(
            counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        return build_state(
            new_counts, total, F.when(step["is_full"], F.least(acc["least"], total))
        )

    codes = F.transform(
        F.split(text, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
    )
    initial = build_state(
        F.array_repeat(F.lit(0), len(alphabet)),
        F.lit(0).cast("long"),
        F.lit(None).cast("long"),
    )
    return F.aggregate(
        let(codes, build_steps),
        initial,
        slide_window,
        lambda acc: math.log2(window) - acc["least"] / _FIXED_POINT_SCALE / window,
    )


def _locate_matches(texts: DataFrame, rules: Sequence[CharacterClass]) -> DataFrame:
    """Return all fixed-pattern matches and entropy candidates with their offsets.

    Spark returns matches without their positions, so offsets are computed as running sums of match and gap lengths.
    """
    text = F.col("text")
    empty_array = F.array().cast("array<struct<kind: string, match: string, gap: int>>")

    def find_all(kind: str, pattern: str) -> Column:
        def build_match(match: Column, gap: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                match.alias("match"),
                F.length(gap).alias("gap"),
            )

        return F.zip_with(
            F.regexp_extract_all(text, F.lit(pattern), 0),
            F.split(text, pattern),
            build_match,
        )

    match_cols = [
        F.when(text.rlike(pattern), find_all(kind, pattern))
        for kind, pattern in PATTERNS.items()
    ]
    if rules:
        prefilter = _min_run_pattern(
            "".join(rule.alphabet for rule in rules), min(rule.window for rule in rules)
        )
        match_cols.append(
            F.when(
                text.rlike(prefilter),
                F.concat(*(find_all(rule.kind, rule.pattern) for rule in rules)),
            )
        )
    matches = texts.select(
        "doc_id",
        F.posexplode(F.concat(*(col.otherwise(empty_array) for col in match_cols))),
    )
    matches = matches.select("doc_id", "pos", "col.*").where(F.col("match").isNotNull())
    running_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.length("match")).over(running_window)
    )
    return with_end_offsets.withColumn("start", F.col("end") - F.length("match"))


def _min_run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex matching at least ``min_length`` consecutive characters from ``alphabet``."""
    escaped_chars = "".join(f"\\x{{{ord(char):x}}}" for char in sorted(set(alphabet)))
    return f"[{escaped_chars}]{{{min_length},}}"
