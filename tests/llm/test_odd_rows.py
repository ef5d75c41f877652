"""Every corpus job on odd rows, clashing columns and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from helpers import data_root
from pagepulse.llm import queries as Q
from pagepulse.llm.balance import balanced_shards
from pagepulse.llm.decontaminate import contamination
from pagepulse.llm.fingerprints import edited_likeness
from pagepulse.llm.license_scan import license_notices
from pagepulse.llm.near_duplicates import near_duplicate_groups
from pagepulse.llm.packing import Encoder, pack, plan_packing, sequences, token_pieces
from pagepulse.llm.quality import quality_grades
from pagepulse.llm.repeats import without_repeats
from pagepulse.llm.secret_scan import BASE62, find_secrets, redact, redacted
from pagepulse.llm.tables import labelled_sample
from pagepulse.llm.toxicity import toxicity_scores


@pytest.fixture(scope="session")
def labels(spark):
    rows = [(n, None if n == 12 else n % 2, n % 3 % 2) for n in range(10, 21)] + [(None, 1, 1), (10, 0, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def benchmark(spark):
    rows = [(1, "one"), (2, None), (3, ""), (None, "same text"), (5, "Word5 other5 word6 other6 word7 other7 word8 other8 word9 other9 word10")]
    return spark.createDataFrame(rows, "item_id long, text string")


def jobs(spark, labels, benchmark):
    return {
        "packing": lambda d: Q.packed_pieces(spark, d).where("piece = 0"),
        "repeats": lambda d: without_repeats(spark, d),
        "contamination": lambda d: contamination(spark, d, benchmark),
        "shards": lambda d: balanced_shards(spark, d),
        "toxicity": lambda d: toxicity_scores(spark, d, labels),
        "near duplicates": lambda d: near_duplicate_groups(spark, d),
        "quality": lambda d: quality_grades(spark, d, labels),
        "licenses": lambda d: license_notices(d),
        "fingerprints": lambda d: edited_likeness(spark, d),
        "secrets": lambda d: d.select("doc_id", redacted(F.col("text"))),
    }


NAMES = ["packing", "repeats", "contamination", "shards", "toxicity", "near duplicates", "quality", "licenses", "fingerprints", "secrets"]


@pytest.mark.parametrize("name", NAMES)
def test_one_row_for_each_odd_row(spark, odd_docs, labels, benchmark, name):
    got = jobs(spark, labels, benchmark)[name](odd_docs)
    ids = lambda df: sorted(str(r["doc_id"]) for r in df.select("doc_id").collect())
    assert ids(got) == ids(odd_docs)


@pytest.mark.parametrize("name", NAMES)
def test_no_rows(spark, no_docs, labels, benchmark, name):
    assert jobs(spark, labels, benchmark)[name](no_docs).collect() == []


def test_values_of_odd_rows(spark, odd_docs, benchmark):
    hits = {r["doc_id"]: r for r in contamination(spark, odd_docs, benchmark).collect()}
    assert (hits[13]["n_hit"], hits[16]["n_hit"], hits[16]["n_items"], hits[10]["n_words"]) == (1, 2, 0, 0)
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(spark, odd_docs).collect()}
    assert groups[10] == groups[11] == groups[12] == 10 and groups[18] == 16
    kept = {r["doc_id"]: r for r in without_repeats(spark, odd_docs).collect()}
    assert kept[2**40]["kept"] == "end" and kept[14]["n_removed"] == 0 and kept[15]["kept"] == "a b c d e f"


def test_near_matches_without_the_rarest_word(spark):
    """The passages are made up for the test; each copy has one word replaced."""
    item = [f"w{n}" for n in range(15)]
    copy = " ".join(item).replace("w7", "other")
    saying = "to be or not to be that is the question"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, saying)], "item_id long, text string")
    # the replaced words stand once in other documents, all others twice or more
    rest = " x ".join(w for w in [*item, *saying.split()] if w not in ("w7", "question"))
    rows = [(1, copy), (2, "w7 alone"), (3, saying.replace("question", "answer")), (4, "a question"), (5, rest), (6, " ".join(item))]
    got = {r["doc_id"]: r for r in contamination(spark, spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert {d: (r["n_hit"], r["n_items"], r["n_near_items"]) for d, r in got.items()} == {
        1: (0, 0, 1), 2: (0, 0, 0), 3: (0, 0, 1), 4: (0, 0, 0), 5: (0, 0, 0), 6: (15, 1, 0)
    }


def test_rows_without_an_id_of_their_own_lose_only_their_own_repeats(spark):
    """The texts are made up for the test: two rows lack an id and two share one, each pair of different length."""
    passage = " ".join(f"p{n}" for n in range(13))
    lead = " ".join(f"lead{n}" for n in range(40))
    clean = " ".join(f"clean{n}" for n in range(50))
    rows = [(1, passage), (None, f"{lead} {passage}"), (None, clean), (None, "short"), (7, f"{passage} {lead}"), (7, clean)]
    got = without_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # the rows with id 7 come before those without one
    expected = [(1, 13, 0, passage), (None, 53, 53, ""), (None, 50, 50, ""), (None, 1, 0, "short"), (7, 53, 13, lead), (7, 50, 0, clean)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_number_of_hash_ranges_changes_no_result(spark, corpus):
    docs = spark.read.parquet(f"{data_root()}/documents.parquet")
    one, many = (sorted(map(tuple, without_repeats(spark, docs, digest=True, slots=n).collect())) for n in (1, 3000))
    assert one == many and any(row[2] for row in one)


def test_sample_of_very_many_labels_is_not_empty(spark):
    labels = spark.range(6_000_000).withColumnRenamed("id", "doc_id")
    docs = labels.withColumn("text", F.lit(""))
    assert 0 < labelled_sample(docs, labels, 5).count() < 20
    assert labelled_sample(docs.limit(100), labels.limit(100), 100).count() == 100


def test_made_up_secrets():
    """The credentials are made up for the test; the forge token's checksum fits its text."""
    from zlib import crc32

    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    check, value = "", crc32(body.encode())
    for _ in range(6):
        check, value = BASE62[value % 62] + check, value // 62
    good, bad = f"ghp_{body}{check}", f"ghp_{body}000000"
    assert find_secrets(f"see {good} and {bad}") == [(4, 44, "forge")]
    # the first match takes "secret" as its value and fails; the search goes on behind it
    assert find_secrets("password=secret: abcdefghijk") == []
    assert find_secrets("İ PASSWORD = 'hunter2hunter2'") == [(2, 28, "assign")]
    assert redact("api_key: abcdefgh1, ok") == "[assign], ok"


def test_sequences_hold_the_documents(spark, odd_docs):
    pieces = token_pieces(odd_docs, os.path.join(os.environ["TOKENIZER_DIR"], Q.TOKENIZER_FILE)).withColumn("length", (F.octet_length("ids") / 4).cast("long"))
    packed = pack(spark, pieces)
    built = {r["sequence_id"]: r["ids"] for r in sequences(packed).collect()}
    for r in packed.collect():
        assert built[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])] == r["ids"]


def test_marks_in_texts_get_their_own_id():
    """The texts are made up for the test; each but the last spells out the mark that ends a text."""
    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], Q.TOKENIZER_FILE)
    mark = "<|endoftext|>"
    texts = [f"{mark}first words", f"in{mark}side a word", f"after a {mark} space", f"at the end {mark}", mark, "no mark < | endoftext"]
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [plain.token_to_id(mark) in ids for ids in expected] == [True] * 5 + [False]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(path)(texts)] == expected


def test_plan_fills_sequences():
    import random

    draw = random.Random(5)
    counts = {n: draw.randrange(40) for n in range(1, 1025)}
    plan = plan_packing(counts)
    fill = [0] * plan.sequences
    for length, _, count, first, offset in sorted(plan.runs, key=lambda r: r[4]):
        for s in range(first, first + count):
            assert fill[s] == offset
            fill[s] += length
    assert sum(fill) == sum(n * c for n, c in counts.items()) and max(fill) <= 1024
    assert plan.sequences <= 1.02 * sum(fill) / 1024


def test_pipeline_drops_rows_without_an_id_of_their_own(spark):
    """The texts are made up for the test, but for one item of the benchmark."""
    root = data_root()
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 100").first()["text"]
    copied, other, alone = (" ".join(f"{w}{n}" for n in range(60)) for w in ("copied", "other", "alone"))
    rows = [(None, copied), (None, copied), (9, copied), (4, other), (4, other), (None, other), (None, alone), (None, item), (5, item)]
    ids = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, root)
    assert ids(one) == sorted([(9, copied), (4, other), (None, alone), (5, item)], key=str)
    clean = corpus_pipeline.drop_benchmark_copies(spark, docs, root)
    assert ids(clean) == sorted(rows[:7], key=str)


def test_pipeline_steps_on_odd_rows(spark, odd_docs, no_docs):
    """Extra columns keep their values, also those called like the steps' own."""
    odd = odd_docs.withColumn("row_number", F.lit("mine")).withColumn("_row", F.lit("mine"))
    for _, step in corpus_pipeline.STAGES[1:-1]:
        kept = step(spark, odd, data_root())
        assert kept.columns == odd.columns and not kept.isEmpty()
        assert kept.where("row_number != 'mine' or _row != 'mine' or slot != 'x'").isEmpty()
        assert step(spark, no_docs, data_root()).isEmpty()


def test_pipeline_keeps_clean_documents(spark):
    root = data_root()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    sizes = [docs.count()]
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, kept, root)
        assert kept.columns == docs.columns
        sizes.append(kept.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.5 * sizes[0]
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() == sizes[4]
