"""Small synthetic corpora and brute-force reference implementations of the operators."""

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables used to generate synthetic words for each test language.
SYLLABLES = {
    "en": "th he in er an re on at ing tion wh sh ly ou".split(),
    "de": "en er sch ein ung keit ge be zu tz pf ü ö ß".split(),
    "fr": "é è eau oi ai que ment tion elle aux ê ç le".split(),
    "es": "ción os as ñ ll rr ado mente que ue ie í ó".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "x",
    "One two THREE",
    "one  two\nthree",
    "É é \N{GRINNING FACE} \N{NO-BREAK SPACE} 中文 \0 <|endoftext|> \x85 end",
    "12345 67890 !!!",
    "a" * 5000,
    "ab " * 700,
    " " * 3000 + "tail",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def to_arrow_table(
    texts: dict[int, str | None], **columns: Callable[[int], object]
) -> pa.Table:
    rows = [
        {
            "doc_id": doc_id,
            "text": texts[doc_id],
            **{name: fn(doc_id) for name, fn in columns.items()},
        }
        for doc_id in texts
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


def make_documents_df(
    spark, texts: dict[int, str | None], **columns: Callable[[int], object]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(texts, **columns)).repartition(
        3, "doc_id"
    )


def assign_random_ids(
    texts: Iterable[str | None], seed: int = 0
) -> dict[int, str | None]:
    """Assign each text a unique random ID from a wide range of positive and negative integers."""
    texts = list(texts)
    return dict(
        zip(random.Random(seed).sample(range(-(1 << 61), 1 << 61), len(texts)), texts)
    )


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), "a document has several rows"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_similarity_components(sets: dict, threshold_pct: int) -> dict:
    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    return reference_connected_components(
        sets,
        (
            pair
            for pair in combinations(sets, 2)
            if is_similar(sets[pair[0]], sets[pair[1]])
        ),
    )


def shingles(items: list | str, width: int) -> set:
    return (
        {
            tuple(items[start : start + width])
            for start in range(max(len(items) - width, 0) + 1)
        }
        if items
        else set()
    )


def word_shingles(text: str | None, width: int = 5) -> set:
    return shingles(WORD_PATTERN.findall((text or "").encode().lower().decode()), width)


def remove_repeated_spans(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """Deduplicate byte spans and return each document's remaining bytes and removed spans."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = deduplicated, [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ]
    return results


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )
