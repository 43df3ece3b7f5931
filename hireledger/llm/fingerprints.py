"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kolcz et al., 2004), Spark built-ins only.

Very common and very rare terms carry little signal, so the lexicon is limited to a range of inverse document
frequencies (IDF). A *signature* is the hash of a text's sorted distinct terms within one subset of the lexicon. The
first subset is the whole lexicon; the others are random and progressively smaller, so they tolerate larger edits.

A large cluster of near-duplicates makes all of its own terms common. Terms below the IDF range therefore form a
secondary lexicon, which is used to pad texts that have too few primary terms.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.frames import pack_columns, store, unpack_columns
from hireledger.operators.lookups import broadcast_if_small, join_salted

# Terms that occur in between 1 in 10 and 1 in 10,000 documents. Regardless of corpus size, this bounds the
# lexicon at 10,000 times the average number of terms per document.
IDF_RANGE = (math.log(10), math.log(10_000))
# Minimum fraction of a text's combined primary and secondary terms used in its fingerprint.
MIN_TERM_COVERAGE = 0.5
# Each entry n defines a subset that samples terms at a rate of 1 / 2**n.
SUBSET_HALVINGS = (
    0,
    1,
    1,
    2,
    2,
    3,
    3,
    4,
    4,
    4,
    5,
    5,
    5,
    5,
    6,
    6,
    6,
    6,
    6,
    7,
    7,
    7,
    7,
    7,
    8,
    8,
    8,
    8,
    9,
    9,
    10,
    11,
)

_SEPARATOR = "."


def hash_text(text: Column | str) -> Column:
    """Return the 128-bit MD5 hash of a text, treating null as an empty string."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = IDF_RANGE
) -> DataFrame:
    """Return each hashed `term` whose `idf` is within `idf_range`, plus those below it, flagged as `secondary`.

    IDF is ln(texts / texts containing the term), with duplicate texts counted once. A term is a lowercased run of
    letters and digits. Terms that occur in only one text are excluded because they cannot produce a match.
    """
    min_idf, max_idf = idf_range
    n_texts = docs.select(hash_text("text")).distinct().count()
    doc_frequencies = (
        docs.select("text")
        .distinct()
        .select(F.explode(_hash_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    term_idfs = doc_frequencies.filter(F.col("count") > 1).select(
        "term", F.log(n_texts / F.col("count")).alias("idf")
    )
    return store(
        term_idfs.filter(F.col("idf") <= max_idf).withColumn(
            "secondary", F.col("idf") < min_idf
        )
    )


def fingerprint_texts(
    docs: DataFrame, lexicon: DataFrame, *, seed: int = 0
) -> DataFrame:
    """Return the `text_key` and `fingerprint` (dot-separated hex signatures) of each distinct `text`.

    Signatures use all of a text's primary terms, plus enough secondary terms, rarest first, to reach
    `MIN_TERM_COVERAGE`. These are added one at a time, so near-duplicates on either side of the threshold stay similar.

    A subset containing none of the text's terms yields an empty signature. A text with no term in either lexicon, such
    as a null or empty one, uses its own hash as its only signature and so matches only exact duplicates.
    """
    terms = docs.select(
        hash_text("text").alias("text_key"), _hash_terms("text").alias("terms")
    ).select("text_key", F.posexplode_outer("terms").alias("place", "term"))
    # Pack a secondary term's IDF above 32 bits of its hash, so one value is both its sort key and its identifier.
    sort_key = F.shiftleft(
        F.floor(F.col("idf") * (1 << 24)), 32
    ) + F.shiftrightunsigned("term", 32)
    term_lookup = broadcast_if_small(
        lexicon.select("term", F.when(F.col("secondary"), sort_key)).toDF(
            "known", "ranked"
        )
    )
    # Keep each text's first row even if its term is not in the lexicon, so that no text is dropped.
    matched_terms = terms.join(
        term_lookup, F.col("term") == F.col("known"), "left"
    ).filter(F.isnotnull("known") | (F.coalesce("place", F.lit(0)) == 0))
    # 32 bits are enough to distinguish lexicon terms and halve the shuffle size. Rehash to 64 bits after the shuffle.
    primary_hashes = F.collect_set(
        F.when(F.isnull("ranked"), F.shiftright("known", 32).cast("int"))
    )
    terms_by_text = matched_terms.groupBy("text_key").agg(
        primary_hashes.alias("halves"), F.collect_set("ranked").alias("reserve")
    )
    signature_terms = _pad_with_secondary_terms("halves", "reserve")
    terms_by_text = terms_by_text.withColumn(
        "terms",
        F.sort_array(
            F.transform(signature_terms, lambda term_hash: F.xxhash64(term_hash))
        ),
    )

    rng = random.Random(seed)
    masks = [
        sum(1 << bit for bit in rng.sample(range(63), halvings))
        for halvings in SUBSET_HALVINGS
    ]
    subsets = F.array(*(_filter_terms_by_mask("terms", mask) for mask in masks))
    signatures = F.transform(
        subsets,
        lambda subset: F.when(F.size(subset) > 0, _hex_hash(subset)).otherwise(""),
    )
    fallback = F.concat(
        _hex_hash(F.col("text_key")), F.lit(_SEPARATOR * (len(masks) - 1))
    )
    fingerprint = F.when(
        F.size("terms") > 0, F.array_join(signatures, _SEPARATOR)
    ).otherwise(fallback)
    return terms_by_text.select("text_key", fingerprint.alias("fingerprint"))


def with_fingerprints(
    docs: DataFrame, lexicon: DataFrame, *, seed: int = 0
) -> DataFrame:
    """Add the `fingerprint` of each row's text to `docs`, replacing any existing column of that name.

    The join is salted to avoid skew from heavily duplicated texts.
    """
    keyed_docs = pack_columns(
        docs, text_key=hash_text("text"), origin=F.spark_partition_id()
    )
    fingerprints_with_counts = store(
        fingerprint_texts(docs, lexicon, seed=seed).join(
            keyed_docs.groupBy("text_key").count(), "text_key"
        )
    )
    return unpack_columns(
        join_salted(
            keyed_docs,
            fingerprints_with_counts,
            ["text_key"],
            size="count",
            spread_by="origin",
        ),
        "fingerprint",
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring subsets that are empty in both fingerprints."""
    signatures = [
        F.split(fingerprint, f"[{_SEPARATOR}]") for fingerprint in (left, right)
    ]
    match_flags = F.array_compact(
        F.zip_with(*signatures, lambda a, b: F.when((a != "") | (b != ""), a == b))
    )
    return F.array_size(F.array_remove(match_flags, False)) / F.array_size(match_flags)


def _hash_terms(text_col: str) -> Column:
    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _pad_with_secondary_terms(primary_col: str, secondary_col: str) -> Column:
    """Return the 32-bit primary term hashes, padded with the rarest secondary terms to reach `MIN_TERM_COVERAGE`."""
    n_missing = F.ceil(
        (F.size(primary_col) + F.size(secondary_col)) * MIN_TERM_COVERAGE
    ).cast("int") - F.size(primary_col)
    rarest_terms = F.slice(
        F.sort_array(secondary_col, asc=False), 1, F.greatest(n_missing, F.lit(0))
    )
    return F.concat(
        primary_col,
        F.transform(
            rarest_terms,
            lambda term: F.shiftright(F.shiftleft(term, 32), 32).cast("int"),
        ),
    )


def _filter_terms_by_mask(terms_col: str, mask: int) -> Column:
    """Keep the terms whose hash has none of the bits in `mask` set."""
    return F.filter(terms_col, lambda term: term.bitwiseAND(mask) == 0)


def _hex_hash(value: Column) -> Column:
    return F.lower(F.hex(F.xxhash64(value)))
