"""Incrementally maintained totals match a full recount, even when batches are replayed or interrupted."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from studydays.llm import token_counts
from studydays.llm.token_counts import TokenLedger
from studydays.llm.tokenizing import Vocabulary
from tests.llm import corpus

CHANGES_SCHEMA = "doc_id long, text string, source string, lang string, deleted boolean"


@pytest.fixture(scope="module")
def vocabularies(spark):
    return [
        Vocabulary(spark, file) for file in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


@pytest.fixture(scope="module")
def recount():
    byte_bpe = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    piece_bpe = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )

    def compute_totals(rows) -> dict:
        totals = defaultdict(int)
        for _, text, source, lang, _ in rows:
            for name, encode in (
                ("byte_bpe_50k", byte_bpe.encode),
                ("piece_bpe_32k", piece_bpe.encode),
            ):
                totals[source, lang, name] += np.array(
                    [1, len((text or "").encode()), len(encode(text or ""))]
                )
        return {group: tuple(measures) for group, measures in totals.items()}

    return compute_totals


def collect_totals(ledger: TokenLedger, as_of: int | None = None) -> dict:
    return {tuple(row[:3]): tuple(row[3:]) for row in ledger.totals(as_of).collect()}


def test_totals_match_recount_after_random_upserts_and_deletes(
    spark, tmp_path, vocabularies, recount
):
    rng, current_docs, expected_totals = random.Random(0), {}, []
    ledger = TokenLedger(spark, str(tmp_path), vocabularies, snapshot_every=2)
    assert collect_totals(ledger) == {}
    for batch_id, batch_size in enumerate([20, 15, 0, 25, 10]):
        choices = (
            [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(batch_size, 50)],
            ["web", "books", None],
            ["en", None],
            [True, False, None],
        )
        rows = [
            (doc_id, *map(rng.choice, choices))
            for doc_id in rng.sample(range(30), batch_size)
        ]
        assert ledger.commit(
            spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(1), batch_id
        )
        current_docs = {
            doc_id: row
            for doc_id, row in (current_docs | {row[0]: row for row in rows}).items()
            if not row[4]
        }
        expected_totals.append(recount(current_docs.values()))
    assert [
        collect_totals(ledger, batch_id) for batch_id in range(5)
    ] == expected_totals


def test_commit_is_idempotent_for_replayed_and_interrupted_batches(
    spark, tmp_path, monkeypatch, vocabularies, recount
):
    first_batch = [(1, "a draft", "web", "en", False)]
    second_batch = [(1, "the final text", "books", "en", False)]
    ledger = TokenLedger(spark, str(tmp_path), vocabularies)
    save_table = token_counts.save_table
    ledger.commit(spark.createDataFrame(first_batch, CHANGES_SCHEMA), 3)

    def fail_on_totals_write(df, path: str):
        return save_table(
            (
                df.where("raise_error('stopped') IS NULL")
                if path.endswith("totals")
                else df
            ),
            path,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(token_counts, "save_table", fail_on_totals_write)
        ledger.commit(spark.createDataFrame(second_batch, CHANGES_SCHEMA), 5)
    assert collect_totals(ledger) == recount(first_batch)

    reopened_ledger = TokenLedger(spark, str(tmp_path), vocabularies)
    batches = [(second_batch, 5), (second_batch, 5), (first_batch, 3)]
    committed = [
        reopened_ledger.commit(spark.createDataFrame(rows, CHANGES_SCHEMA), batch_id)
        for rows, batch_id in batches
    ]
    assert committed == [True, False, False]
    assert collect_totals(reopened_ledger) == recount(second_batch)
    with pytest.raises(ValueError, match="older"):
        reopened_ledger.commit(spark.createDataFrame(first_batch, CHANGES_SCHEMA), 4)


def test_delete_overrides_upsert_in_same_batch_and_retracts_retired_tokenizer_counts(
    spark, tmp_path, vocabularies
):
    row = (1, "some text", "web", "en")
    TokenLedger(spark, str(tmp_path), vocabularies).commit(
        spark.createDataFrame([(*row, False)], CHANGES_SCHEMA), 0
    )
    ledger = TokenLedger(spark, str(tmp_path), vocabularies[:1])
    ledger.commit(
        spark.createDataFrame(
            [(*row, False), (1, None, None, None, True)], CHANGES_SCHEMA
        ),
        1,
    )
    assert collect_totals(ledger) == {}


def rows_scanned(df) -> int:
    execution = df._jdf.queryExecution()
    df.collect()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_small_batch_prunes_scan_of_large_ledger(
    spark, tmp_path, configure, vocabularies
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    docs_df = spark.range(20_100).selectExpr(
        "int(id) AS doc_id", "'a' AS text", "'web' AS source", "'en' AS lang"
    )
    ledger = TokenLedger(spark, str(tmp_path), vocabularies[:1])
    ledger.commit(docs_df.where("doc_id < 20000"), 0)
    deltas_df = spark.read.parquet(f"{tmp_path}/*/deltas")
    updates_df = docs_df.where("doc_id IN (7, 19000)")
    assert (
        2
        <= rows_scanned(deltas_df.where(token_counts._build_pruning_filter(updates_df)))
        < 2000
    )
    assert (
        rows_scanned(
            deltas_df.where(
                token_counts._build_pruning_filter(docs_df.where("doc_id >= 20000"))
            )
        )
        == 0
    )
    ledger.commit(updates_df.replace("web", "books"), 1)
    assert {
        group[0]: measures[0] for group, measures in collect_totals(ledger).items()
    } == {"web": 19_998, "books": 2}
