"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are shuffled, tokenised and concatenated into one stream, which is split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence a *slot* (its position in training order) without a sort or a lookup table.
Each range of slots is written as one file of raw token ids with a fixed stride, so a trainer can read sequentially
and resume from any slot with a single seek.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.feistel import shuffle_indexes
from hireledger.llm.frames import store, workspace
from hireledger.llm.tokenizer import Vocabulary
from hireledger.llm.words import list_array, concat_ranges, iter_text_chunks
from hireledger.operators.shaping import union_all
from hireledger.runtime.filesystem import Folder, resolve_arrow_path
from hireledger.runtime.literals import create_local_df

MANIFEST_FILE = "manifest.json"

_SEGMENT_SCHEMA = "slot long, sequence long, offset long, doc_id long, tokens binary"
_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence long, n_tokens long, tokens_crc32 long, doc_ids array<long>"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. Saved as the manifest after all shards have been written."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    seed: int

    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)


def shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:08}.bin"


def write_training_shards(
    docs_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    sequence_length: int = 2048,
    sequences_per_shard: int = 2048,
    seed: int = 0,
    shuffle_by: Sequence[str] = ("doc_id",),
    waves: int = 3,
) -> DataFrame:
    """Write `docs_df` as token shards in a new `folder` and return an index with one row per sequence.

    The index has `slot`, `shard`, `byte_offset`, `sequence` (position in the token stream), `n_tokens`, `tokens_crc32`
    (checksum of the stored bytes) and `doc_ids`. The last sequence of the stream is padded with end-of-text tokens.

    The output bytes depend only on the rows and `seed`, not on partitioning. A null or empty text produces only an
    end-of-text token, and a long text spans multiple sequences. Rows are not deduplicated; those with the same text
    and `shuffle_by` values are adjacent in the stream. Shards are written in up to `waves` passes, so only one pass's
    share of the tokens is shuffled at a time.
    Executors write with pyarrow, so `folder` must be on a shared mount, HDFS, S3, GCS or Azure.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs_df.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.exists(""):
        raise FileExistsError(f"{folder} exists already")
    location = output_dir.for_tasks()

    with workspace(spark) as persist_result:
        tokenised_df = store(_tokenise(docs_df, vocabulary, seed, shuffle_by))
        token_counts = dict(
            tokenised_df.groupBy("part").agg(F.sum("n_tokens")).collect()
        )
        part_starts = np.cumsum(
            [
                0,
                *(
                    token_counts.get(part, 0)
                    for part in range(max(token_counts, default=-1) + 1)
                ),
            ]
        )
        n_sequences = -(-int(part_starts[-1]) // sequence_length)
        layout = ShardLayout(
            n_sequences,
            sequence_length,
            sequences_per_shard,
            vocabulary.dtype(),
            vocabulary.end_of_text(),
            seed,
        )
        index_dfs = [create_local_df(spark, [], _INDEX_SCHEMA)]
        shards_per_wave = max(1, -(-layout.n_shards() // waves))
        for first_shard in range(0, layout.n_shards(), shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.n_shards())
            )
            segments_df = tokenised_df.mapInArrow(
                partial(_split_into_segments, layout, part_starts, shards),
                _SEGMENT_SCHEMA,
            )
            partition_id = (
                F.floor(F.col("slot") / sequences_per_shard) - first_shard
            ).cast("int")
            partitioned_df = segments_df.repartitionById(len(shards), partition_id)
            index_dfs.append(
                store(
                    partitioned_df.mapInArrow(
                        partial(_write_shard, layout, *location), _INDEX_SCHEMA
                    )
                )
            )
        index_df = persist_result(union_all(index_dfs))
    output_dir.write_text(MANIFEST_FILE, json.dumps(asdict(layout), indent=1))
    return index_df


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids in training order, starting at `start_slot`. Does not use Spark."""
    files, root = resolve_arrow_path(folder)
    with files.open_input_stream(f"{root}/{MANIFEST_FILE}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    if start_slot >= layout.n_sequences:
        return
    first_shard, n_skipped = divmod(start_slot, layout.sequences_per_shard)
    for shard_id in range(first_shard, layout.n_shards()):
        with files.open_input_file(f"{root}/{shard_name(shard_id)}") as stream:
            stream.seek(n_skipped * layout.stride() if shard_id == first_shard else 0)
            while record := stream.read(layout.stride()):
                yield np.frombuffer(record, layout.dtype)


def _tokenise(
    docs_df: DataFrame, vocabulary: Vocabulary, seed: int, shuffle_by: Sequence[str]
) -> DataFrame:
    """Shuffle and tokenise documents, returning their `tokens` and `start` offset within their partition (`part`)."""
    vocabulary_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        tuple(vocabulary)
    )
    # Each Python worker fills its own copy of the cache and reuses it across tasks. Its contents never affect results.
    cache_broadcast = docs_df.sparkSession.sparkContext.broadcast({})
    bytes_per_token = np.dtype(vocabulary.dtype()).itemsize

    def encode_partition(batches):
        encode = Vocabulary(*vocabulary_broadcast.value).batch_encoder(
            cache_broadcast.value
        )
        offset = 0
        for batch in batches:
            metadata = batch.drop_columns("text")
            for texts in iter_text_chunks(batch["text"]):
                tokens = encode(texts)
                counts = np.array(
                    [len(doc_tokens) // bytes_per_token for doc_tokens in tokens]
                )
                token_columns = {
                    "start": offset + np.cumsum(counts) - counts,
                    "n_tokens": counts,
                    "tokens": tokens,
                }
                yield pa.record_batch(
                    {
                        **{
                            name: metadata[name][: len(texts)]
                            for name in ("doc_id", "part")
                        },
                        **token_columns,
                    }
                )
                metadata, offset = metadata.slice(len(texts)), offset + counts.sum()

    shuffle_key = F.xxhash64(F.lit(seed), *shuffle_by, "text").alias("draw")
    # The source partition id lets heavily duplicated rows be split across tasks. Their relative order is irrelevant.
    keyed_df = docs_df.select(
        F.col("doc_id").cast("long"),
        "text",
        shuffle_key,
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = keyed_df.repartitionByRange(
        "draw", "doc_id", "origin"
    ).sortWithinPartitions("draw", "doc_id")
    partitioned_df = sorted_df.select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    )
    return partitioned_df.mapInArrow(
        encode_partition,
        "doc_id long, part int, start long, n_tokens long, tokens binary",
    )


def _split_into_segments(
    layout: ShardLayout, part_starts: np.ndarray, shards: range, batches
):
    """Split documents at sequence boundaries and yield the segments whose slots belong to `shards`."""
    seq_len = layout.sequence_length
    bytes_per_token = np.dtype(layout.dtype).itemsize
    for batch in batches:
        doc_starts = part_starts[batch["part"].to_numpy()] + batch["start"].to_numpy()
        doc_ends = doc_starts + batch["n_tokens"].to_numpy()
        n_segments = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        doc_idx = np.repeat(np.arange(len(batch)), n_segments)
        seq_ids = concat_ranges(doc_starts // seq_len, n_segments)
        starts = np.maximum(doc_starts[doc_idx], seq_ids * seq_len)
        ends = np.minimum(doc_ends[doc_idx], (seq_ids + 1) * seq_len)
        # Segments are contiguous in the batch's data buffer, so reuse it and compute only the new offsets.
        tokens = batch["tokens"].cast(pa.large_binary())
        _, doc_offsets, data = tokens.buffers()
        offsets = np.cumsum(
            [
                np.frombuffer(doc_offsets, np.int64)[tokens.offset],
                *(ends - starts) * bytes_per_token,
            ]
        )
        slots = shuffle_indexes(seq_ids, layout.n_sequences, layout.seed)
        segments = {
            "slot": slots,
            "sequence": seq_ids,
            "offset": starts % seq_len,
            "doc_id": batch["doc_id"].take(doc_idx),
            "tokens": pa.Array.from_buffers(
                tokens.type, len(doc_idx), [None, pa.py_buffer(offsets), data]
            ).cast("binary"),
        }
        shard_ids = slots // layout.sequences_per_shard
        yield pa.record_batch(segments).filter(
            (shards.start <= shard_ids) & (shard_ids < shards.stop)
        )


def _write_shard(layout: ShardLayout, files: FileSystem, root: str, batches):
    """Assemble this partition's segments into a single shard, write it and yield its index rows."""
    batches = list(batches)
    if not batches:
        return
    segments = pa.Table.from_batches(batches).sort_by(
        [("slot", "ascending"), ("offset", "ascending")]
    )
    slots, first_segment_idx, n_segments = np.unique(
        segments["slot"].to_numpy(), return_index=True, return_counts=True
    )
    shard_ids, row_indexes = divmod(slots, layout.sequences_per_shard)
    records = np.full(
        (len(slots), layout.sequence_length), layout.end_of_text, layout.dtype
    )
    n_tokens = np.zeros(len(slots), np.int64)
    for row_idx, segment in zip(
        np.repeat(row_indexes, n_segments), segments["tokens"], strict=True
    ):
        token_ids = np.frombuffer(segment.as_buffer(), layout.dtype)
        records[row_idx, n_tokens[row_idx] : n_tokens[row_idx] + len(token_ids)] = (
            token_ids
        )
        n_tokens[row_idx] += len(token_ids)
    _write_atomically(files, root, shard_name(shard_ids[0]), records.tobytes())
    yield pa.record_batch(
        {
            "slot": slots,
            "shard": shard_ids,
            "byte_offset": row_indexes * layout.stride(),
            "sequence": segments["sequence"].to_numpy()[first_segment_idx],
            "n_tokens": n_tokens,
            "tokens_crc32": [zlib.crc32(record) for record in records],
            "doc_ids": list_array(segments["doc_id"].combine_chunks(), n_segments),
        }
    )


def _write_atomically(
    files: FileSystem, root: str, filename: str, content: bytes
) -> None:
    """Write to a temporary file, then move it into place. Task retries write the same bytes, so this is idempotent."""
    files.create_dir(root)
    temp_path = f"{root}/.{filename}.{TaskContext.get().taskAttemptId()}"
    with files.open_output_stream(temp_path) as stream:
        stream.write(content)
    files.move(temp_path, f"{root}/{filename}")
