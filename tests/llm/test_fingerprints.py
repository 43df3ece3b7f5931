import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hireledger.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from hireledger.runtime.literals import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    apply_random_edits,
)
from tests.support import rows, sorted_rows


def collect_fingerprints(docs, lexicon):
    return [
        fingerprint
        for _, fingerprint in sorted_rows(
            with_fingerprints(docs, lexicon), "doc_id", "fingerprint"
        )
    ]


def mean_similarity(spark, first, second):
    pairs = create_local_df(spark, zip(first, second), "a string, b string")
    return pairs.agg(F.avg(fingerprint_similarity("a", "b"))).first()[0]


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, checked_plans):
    rng = random.Random(0)
    texts = [
        f"The, {generate_text(rng, 3, vocabulary=12).upper()} only{i}"
        for i in range(400)
    ]
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_frequencies = Counter(term for terms in term_sets for term in terms)
    in_range_terms = {
        term
        for term, count in doc_frequencies.items()
        if 1 <= math.log(len(texts) / count) <= 4
    }
    docs = make_documents(spark, texts)
    lexicon = build_lexicon(docs, (1, 4))
    filtered_terms = [frozenset(terms & in_range_terms) for terms in term_sets]
    fingerprints = collect_fingerprints(docs, lexicon)
    assert lexicon.filter("NOT secondary").count() == len(in_range_terms) == 12
    assert rows(
        lexicon.filter("secondary").select(F.col("term") == F.xxhash64(F.lit("the")))
    ) == [(True,)]
    assert (
        len(set(filtered_terms))
        == len(set(fingerprints))
        == len(set(zip(filtered_terms, fingerprints)))
        < len(texts)
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 200) for _ in range(200)]
    lexicon = build_lexicon(make_documents(spark, texts))
    unedited, lightly_edited, heavily_edited = (
        collect_fingerprints(
            make_documents(
                spark, [apply_random_edits(rng, text, n_edits) for text in texts]
            ),
            lexicon,
        )
        for n_edits in (0, 3, 100)
    )
    means = [
        mean_similarity(spark, unedited, other)
        for other in (unedited, lightly_edited, heavily_edited, unedited[1:])
    ]
    assert 1 == means[0] > means[1] > 0.7 > means[2] > 0.05 > means[3]


def test_exact_duplicates_do_not_affect_fingerprints(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 100) for _ in range(200)]
    docs = make_documents(spark, texts)
    docs_with_duplicates = make_documents(spark, texts + texts[:1] * 100)
    assert collect_fingerprints(
        docs, build_lexicon(docs_with_duplicates)
    ) == collect_fingerprints(docs, build_lexicon(docs))


def test_near_duplicates_stay_similar_when_one_third_of_corpus(spark):
    rng = random.Random(3)
    original, *unrelated = (generate_text(rng, 200) for _ in range(201))
    # Synthetic near-duplicates: one uppercased, and the rest with a single-word edit.
    near_duplicates = [
        original,
        original.upper(),
        *(apply_random_edits(rng, original, 1) for _ in range(98)),
    ]
    docs = make_documents(spark, near_duplicates + unrelated)
    fingerprints = collect_fingerprints(docs, build_lexicon(docs))
    pairs = create_local_df(
        spark,
        [(fingerprints[0], other) for other in fingerprints[2:100]],
        "a string, b string",
    )
    min_similarity, avg_similarity = pairs.agg(
        F.min(fingerprint_similarity("a", "b")), F.avg(fingerprint_similarity("a", "b"))
    ).first()
    assert fingerprints[0] == fingerprints[1]
    assert min_similarity > 0 and avg_similarity > 0.7
    assert mean_similarity(spark, fingerprints[:1] * 200, fingerprints[100:]) < 0.05


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    fingerprinted = with_fingerprints(
        docs.withColumn("fingerprint", F.lit(1)), build_lexicon(docs, (0, 9))
    )
    by_text = dict(rows(fingerprinted, "text", "fingerprint"))
    assert by_text[None] == by_text[""] != by_text[" \t\n "]
    assert by_text[EDGE_CASE_ROWS[0][1]] == by_text[EDGE_CASE_ROWS[3][1]]
    assert len(set(by_text.values())) == len(by_text) - 2
    assert rows(
        fingerprinted.select(fingerprint_similarity("fingerprint", "fingerprint"))
    ) == [(1.0,)] * len(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(fingerprinted.collect())
    empty_docs = make_documents(spark, [])
    assert collect_fingerprints(empty_docs, build_lexicon(empty_docs)) == []


def test_skewed_text_is_spread_across_partitions(spark, many_partitions):
    docs = spark.range(12_000, numPartitions=16).selectExpr(
        "id AS doc_id", "if(id % 9 = 0, string(id), 'x') AS text"
    )
    fingerprinted = with_fingerprints(docs, build_lexicon(docs)).select(
        "text", "fingerprint", F.spark_partition_id()
    )
    partition_counts = Counter(
        row[1:] for row in fingerprinted.collect() if row.text == "x"
    )
    assert partition_counts.total() == 10_666 > max(partition_counts.values())
    assert len({fingerprint for fingerprint, _ in partition_counts}) == 1
