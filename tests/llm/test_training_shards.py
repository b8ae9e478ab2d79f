from pathlib import Path

import numpy as np
import pytest

from estatemirror.errors import UsageError
from estatemirror.llm.training_shards import (
    read_layout,
    read_shards,
    iter_sequences,
    shard_name,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    tokenizers,
    with_conflicting_columns,
)

ROWS = [*[(-i, generate_text(i, i)) for i in range(1, 120)], *EDGE_CASE_ROWS]


def read_shard_files(shard_dir: str) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(Path(shard_dir).glob("*.bin"))
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("shards") / "with a blank")
    df = with_conflicting_columns(documents(spark, ROWS), "block", "tie")
    write_shards(df, tokenizers().own, path, "a key", length=500, per_shard=300)
    return path


def test_inverting_permutation_restores_document_order(folder):
    layout = read_layout(folder)
    shards = read_shard_files(folder)
    assert {name: len(data) for name, data in shards.items()} == {
        shard_name(shard): 1000 * len(layout.slots(shard))
        for shard in range(layout.shards)
    }
    sequences_by_slot = np.frombuffer(b"".join(shards.values()), "<u2").reshape(-1, 500)
    stream, padding = np.split(
        sequences_by_slot[
            layout.order.forward(np.arange(len(sequences_by_slot)))
        ].ravel(),
        [layout.tokens],
    )
    assert len(padding) < 500 and set(padding) <= {layout.end_of_text}

    *encoded_docs, remainder = np.split(
        stream, np.flatnonzero(stream == layout.end_of_text) + 1
    )
    texts = [tokenizers().library.decode(ids[:-1].tolist()) for ids in encoded_docs]
    expected = sorted(
        (-np.inf if doc_id is None else doc_id, text or "") for doc_id, text in ROWS
    )
    assert (
        not len(remainder)
        and sorted(zip([doc_id for doc_id, _ in expected], texts, strict=True))
        == expected
    )


def test_shard_files_are_independent_of_partitioning(spark, folder, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "7"})
    reordered_df = documents(spark, ROWS[::-1]).repartition(3)
    write_shards(
        reordered_df,
        tokenizers().own,
        str(tmp_path),
        "a key",
        length=500,
        per_shard=300,
        waves=1,
    )
    assert read_shard_files(str(tmp_path)) == read_shard_files(folder)


@pytest.mark.parametrize("slot", [0, 301, 10**6])
def test_reading_resumes_at_any_slot(spark, folder, slot):
    layout = read_layout(folder)
    remaining_bytes = b"".join(read_shard_files(folder).values())[1000 * slot :]
    assert (
        b"".join(ids.tobytes() for ids in iter_sequences(folder, slot))
        == remaining_bytes
    )
    rows = sorted(read_shards(spark, folder, slot).collect())
    assert b"".join(row.record for row in rows) == remaining_bytes
    assert list(layout.order.forward(np.array([row.sequence for row in rows]))) == list(
        range(slot, layout.sequences)
    )
    assert slot or sum(row.n_tokens for row in rows) == layout.tokens


def test_existing_shards_are_not_overwritten(spark, folder):
    with pytest.raises(UsageError):
        write_shards(documents(spark, ROWS), tokenizers().own, folder, "another key")


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_shards(
            documents(spark, []), tokenizers().own, str(tmp_path), "a key"
        ).shards
        == 0
    )
    assert (
        read_shards(spark, str(tmp_path)).collect()
        == list(iter_sequences(str(tmp_path)))
        == []
    )
