"""Test that each block receives the responses to its own requests, with and without intermediate shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from studydays.llm import exchange


def count_by_key_via_exchange(df, parts: int):
    """Return each row's ``id``, the row count for its ``key``, and the request count of the partition that served it."""

    def build_requests(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                ids, keys = (
                    column.to_numpy() for column in batch.slice(start, 500).columns
                )
                yield exchange.build_count_requests(keys.view(np.uint64), ids, parts)

    def handle_requests(partition_id: int, requests: np.ndarray) -> np.ndarray:
        return exchange.aggregate_count_requests(requests)[0] + (len(requests) << 32)

    def build_result(context, responses) -> pa.Table:
        ids, responses = exchange.responses_by_owner(context, responses)
        return pa.table(
            {"id": ids, "count": responses % (1 << 32), "load": responses >> 32}
        )

    service = exchange.PartitionService(
        exchange.KEY_COUNT, np.dtype(np.int64), handle_requests
    )
    return exchange.exchange_requests(
        df,
        build_requests,
        service,
        build_result,
        "id long, count long, load long",
        parts,
    )


@pytest.mark.parametrize("fan_out, shuffles", [(4096, 2), (6, 4), (3, 8)])
def test_counts_skewed_keys_with_bounded_partition_load(
    spark, monkeypatch, capsys, fan_out, shuffles
):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    skewed_df = spark.range(12_000, numPartitions=5).selectExpr(
        "id", "xxhash64(if(id % 3 = 0, -1, id % 3000)) AS key"
    )
    counts_df = count_by_key_via_exchange(skewed_df, parts=30)
    counts_df.explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    rows = counts_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (row_id, 4 if row_id % 3 else 4000) for row_id in range(12_000)
    ]
    assert max(row.load for row in rows) < 500
