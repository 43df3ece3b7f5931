import random
import zlib
from collections import Counter

import numpy as np
import pytest

from hireledger.llm.queries import load_default_vocabulary
from hireledger.llm.tokenizer import Vocabulary
from hireledger.llm.training_order import (
    read_sequences,
    shard_name,
    write_training_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

SMALL_SHARD_OPTIONS = {"sequence_length": 32, "sequences_per_shard": 50}
TEXTS = [generate_text(random.Random(seed), seed % 70) for seed in range(100)] + [
    "<|endoftext|> is only text"
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def decode(shard_dir, index, vocabulary):
    """Restore the original sequence order and return a Counter of decoded (doc_id, text) pairs."""
    sequences, tokens, doc_ids = list(read_sequences(str(shard_dir))), [], []
    for row in sorted(index, key=lambda row: row.sequence):
        doc_ids += row.doc_ids[
            bool(tokens) and tokens[-1] != vocabulary.end_of_text() :
        ]
        tokens += sequences[row.slot][: row.n_tokens].tolist()
    end_offsets = np.flatnonzero(np.array(tokens) == vocabulary.end_of_text())
    texts = vocabulary.encoding().decode_batch(
        [tokens[start:end] for start, end in zip([0, *end_offsets + 1], end_offsets)]
    )
    return Counter(zip(doc_ids, texts, strict=True))


def test_shuffled_shards_round_trip_and_resume_from_any_offset(
    spark, tmp_path, vocabulary, many_partitions
):
    shard_dir = tmp_path / "100% of it"
    index = (
        write_training_shards(
            make_documents(spark, TEXTS),
            str(shard_dir),
            vocabulary,
            **SMALL_SHARD_OPTIONS,
        )
        .orderBy("slot")
        .collect()
    )
    assert decode(shard_dir, index, vocabulary) == Counter(enumerate(TEXTS))
    assert (
        [row.slot for row in index]
        == sorted(row.sequence for row in index)
        == list(range(len(index)))
    )
    assert sum(row.slot == row.sequence for row in index) < 10
    for row in index:
        record = (shard_dir / shard_name(row.shard)).read_bytes()[
            row.byte_offset : row.byte_offset + 64
        ]
        assert zlib.crc32(record) == row.tokens_crc32
    for start in (0, 49, 50, 123, len(index)):
        resumed_sequences = read_sequences(str(shard_dir), start)
        assert [zlib.crc32(token_ids) for token_ids in resumed_sequences] == [
            row.tokens_crc32 for row in index[start:]
        ]


def test_shard_bytes_depend_on_seed_but_not_partitioning_or_wave_count(
    spark, tmp_path, vocabulary, settings
):
    def write_and_read_shards(dir_name, docs_df, **options):
        write_training_shards(
            docs_df,
            str(tmp_path / dir_name),
            vocabulary,
            **SMALL_SHARD_OPTIONS,
            **options,
        )
        return [
            path.read_bytes() for path in sorted((tmp_path / dir_name).glob("*.bin"))
        ]

    docs_df = make_documents(spark, TEXTS)
    baseline = write_and_read_shards("first", docs_df, waves=1)
    assert baseline != write_and_read_shards("reseeded", docs_df, waves=1, seed=1)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert baseline == write_and_read_shards("spread", docs_df.repartition(3), waves=2)
    with pytest.raises(FileExistsError):
        write_and_read_shards("first", docs_df)


def test_edge_case_rows_round_trip_with_token_ids_above_uint16(spark, tmp_path):
    large_id_vocabulary = Vocabulary(
        {bytes([byte]): 70_000 + byte for byte in range(256)}
    )
    index = write_training_shards(
        make_edge_case_documents(spark), str(tmp_path / "odd"), large_id_vocabulary
    ).collect()
    assert decode(tmp_path / "odd", index, large_id_vocabulary) == Counter(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_long_whitespace_run_round_trips(vocabulary):
    text = " " * 2_000_000 + "x"
    assert (
        vocabulary.encoding().decode(
            np.frombuffer(vocabulary.encoder()(text), "<u2")[:-1].tolist()
        )
        == text
    )


def test_empty_input_writes_manifest_without_shards(spark, tmp_path, vocabulary):
    assert (
        write_training_shards(
            make_documents(spark, []), str(tmp_path / "none"), vocabulary
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path / "none"))) == []
